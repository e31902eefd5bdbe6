import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from spokeline.llm.byte_bpe import Vocabulary, decode, encode, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_equals_tiktoken(ranks):
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    parts = ["'", "'", " ", " ", "\n", "\t", "\r\n", "\xa0", "　", "\x85", "s", "t", "re", "ve", "ll", "l", "d",
             "r", "e", "word", "A", "9", "²", "$", "...", "é", "ж", "字", "\U0001f600"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(20_000)]
    texts += ["", "a" * 3000, "ab" * 400 + "!", " " * 700 + "x", "=" * 5000, "<|endoftext|>"]
    found = Vocabulary(ranks).encode(pa.array(texts))
    assert [ids(f) for f in found] == [expected.encode_ordinary(t) for t in texts]


def test_round_trip_and_odd_rows(spark, ranks):
    rows = [(1, "It's a bike.\n\nWe'll ride", "x"), (2, None, None), (3, "", "x"), (1, "café \U0001f6b2" * 9000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    found = decode(encode(docs, ranks), ranks).collect()
    assert sorted(bytes(r.decoded).decode() for r in found) == sorted(t or "" for _, t, _ in rows)
    for r in found:
        offsets = ids(r.token_offsets)
        assert len(offsets) == len(ids(r.token_ids)) + 1 and offsets[-1] == len((r.text or "").encode())
    assert decode(encode(docs.limit(0), ranks), ranks).count() == 0
