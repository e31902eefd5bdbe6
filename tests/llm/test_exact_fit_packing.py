import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from spokeline.llm.exact_fit_packing import cut, pack, plan, read_byte_level_file


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_plan_uses_every_piece_once():
    draw = random.Random(4)
    for _ in range(30):
        counts = Counter(draw.choices(range(1, 65), k=draw.randrange(400)))
        plans = plan(counts, 64)
        used = Counter()
        for lengths, times in plans:
            assert times > 0 and sum(lengths) <= 64
            for length in lengths:
                used[length] += times
        assert used == counts
        least = -(-sum(length * n for length, n in counts.items()) // 64)
        halves = sum(n for length, n in counts.items() if length > 32)
        assert sum(times for _, times in plans) <= 1.06 * max(least, halves) + 1


@pytest.mark.parametrize("counts, sequences", [
    ({}, 0), ({8: 5}, 5), ({5: 1, 3: 1}, 1), ({4: 4}, 2), ({5: 2, 2: 2, 1: 2}, 2), ({3: 1, 2: 2, 1: 1}, 1)])
def test_exact_complements(counts, sequences):
    assert sum(times for _, times in plan(counts, 8)) == sequences


def test_pieces_and_sequences(spark, path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    draw = random.Random(2)
    texts = [None, "", "It's", "naïve <|endoftext|> 字", "bike " * 5000, "x" * 3000]
    texts += [" ".join(draw.choices(["ride", "Hill", "42", "\n", "wheel!"], k=draw.randrange(900))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    found = pack(cut(docs.repartition(5), read_byte_level_file(path))).collect()
    by_doc, by_sequence = {}, {}
    for r in found:
        assert r.length == len(r.token_ids) // 4
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == [*range(len(pieces))]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert all(r.length == 1024 for r in pieces[1:]) and len(pieces) == -(-len(expected) // 1024)
        ids = b"".join(bytes(r.token_ids) for r in pieces)
        assert zlib.crc32(ids) == zlib.crc32(np.array(expected, "<u4").tobytes())
    for rows in by_sequence.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == np.cumsum([0, *(r.length for r in rows)])[:-1].tolist()
        assert sum(r.length for r in rows) <= 1024
    least = -(-sum(r.length for r in found) // 1024)
    assert len(by_sequence) <= least + 3


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(cut(docs, read_byte_level_file(path))).count() == 0
