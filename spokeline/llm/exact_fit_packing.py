"""Packing of tokenised documents into sequences of fixed length.

Pieces of equal length can stand for one another, so the packing is planned on the
number of pieces of each length, a table no longer than a sequence, and then dealt
out to any number of pieces in parallel.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from spokeline.llm.common import beside_own_row, prepare, stored, text_slices

SEQUENCE_TOKENS = 1024
END_ID = 2

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_byte_level_file(path: str) -> dict[bytes, int]:
    """Ids of a byte-level BPE tokenizer file of the ``tokenizers`` library, by bytes.

    Such files write each byte as a printable character: those that are printable in
    Latin-1 as themselves, the others as the characters from 256 on. Special tokens
    are left out, so their names in a text are ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    alphabet = {chr(b): b for b in plain}
    alphabet |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"] for t in content.get("added_tokens", [])}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids don't follow the order of merges")
    return {bytes(alphabet[c] for c in token): number for token, number in model["vocab"].items()
            if token not in special}


_encodings: dict[str, tiktoken.Encoding] = {}


def cut(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text",
        size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those longer than ``size``.

    Returns a row per piece: the id, ``piece`` from 0, ``start``, the number of the
    document's tokens before it, ``length`` and ``token_ids``, little-endian unsigned
    32-bit integers. All pieces of a cut document are full but the first. A null or
    empty text is one piece with the end token only.
    """
    prepare(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    name = hashlib.sha1(repr(ranks).encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encodings:
            _encodings[name] = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=sent.value,
                                                 special_tokens={})
        encode = _encodings[name].encode_to_numpy
        for part in text_slices(batches):
            rows, numbers, starts, ids = [], [], [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                tokens = np.append(encode(text or "", disallowed_special=()), end_id).astype("<u4")
                cuts = [0, *range(len(tokens) % size or size, len(tokens) + 1, size)]
                if len(tokens) < size:
                    cuts = [0, len(tokens)]
                for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(a)
                    ids.append(tokens[a:b].tobytes())
            yield pa.record_batch({
                "id": part.column("id").take(pa.array(rows)), "piece": pa.array(numbers, pa.int32()),
                "start": pa.array(starts, pa.int64()), "length": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "token_ids": pa.array(ids, pa.binary())})

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, piece int, start long, length long, token_ids binary"
                            ).withColumnRenamed("id", id_column)


def _exact_fit(gap: int, stock: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three lengths in stock that fill ``gap`` exactly, longest first."""
    if stock[gap]:
        return (gap,)
    lengths = np.flatnonzero(stock[:gap])[::-1]

    def pair(total: int, most: int) -> tuple[int, int] | None:
        first = lengths[(stock[lengths] > 0) & (lengths < total) & (lengths <= most)
                        & (2 * lengths >= total)]
        found = first[(stock[total - first] > 0) & ((2 * first != total) | (stock[first] > 1))]
        return (int(found[0]), total - int(found[0])) if len(found) else None

    if found := pair(gap, gap):
        return found
    for first in map(int, lengths[3 * lengths >= gap]):
        stock[first] -= 1
        found = pair(gap - first, first)
        stock[first] += 1
        if found:
            return (first, *found)
    return None


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of piece lengths that share a sequence, and how often each is used.

    The longest length left is completed by one to three others that fill its gap
    exactly. Where none do, the longest that fits is added and the rest filled in the
    same way. A combination is used until one of its lengths runs out, so there are
    few of them however many pieces there are.
    """
    stock = np.zeros(size + 1, dtype=np.int64)
    for length, count in counts.items():
        stock[length] = count
    plans = []
    for longest in range(size, 0, -1):
        while stock[longest]:
            chosen, gap = [longest], size - longest
            stock[longest] -= 1
            while gap:
                found = _exact_fit(gap, stock)
                if not found:
                    fitting = np.flatnonzero(stock[:gap])
                    if not len(fitting):
                        break
                    found = (int(fitting[-1]),)
                for length in found:
                    stock[length] -= 1
                chosen += found
                gap -= sum(found)
            needs = Counter(chosen)
            more = min(int(stock[length]) // times for length, times in needs.items())
            for length, times in needs.items():
                stock[length] -= more * times
            plans.append((tuple(chosen), more + 1))
    return plans


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in a sequence.

    Needs a column ``length`` from 1 to ``size``; all others are kept, and existing
    columns with the names of the results replaced. Sequences have no gaps before or
    between pieces.
    """
    prepare(pieces.sparkSession)
    return beside_own_row(pieces, {"length": "length"}, ("sequence_id", "offset"), lambda rows: _place(rows, size))


def _place(pieces: DataFrame, size: int) -> DataFrame:
    """Place rows of ``length`` and ``own_row``."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(size + 1, dtype=np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = np.asarray(batch.column("length"), dtype=np.int64)
            order = np.argsort(lengths, kind="stable")
            times = np.bincount(lengths, minlength=size + 1)
            ranks = np.empty(len(lengths), dtype=np.int64)
            ranks[order] = np.arange(len(lengths)) + np.repeat(seen - np.cumsum(times) + times, times)
            seen += times
            yield (batch.append_column("pack_task", pa.array(np.full(len(lengths), task), pa.int64()))
                   .append_column("pack_rank", pa.array(ranks)))

    schema = StructType(list(pieces.schema.fields)).add("pack_task", "long").add("pack_rank", "long")
    numbered = stored(pieces.mapInArrow(number, schema), "pieces")
    earlier = Window.partitionBy("length").orderBy("pack_task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = numbered.groupBy("length", "pack_task").agg(F.count("*").alias("n"))
    before = by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    # At most one row for each length up to a sequence's.
    counts = dict(numbered.groupBy("length").count().collect())

    used, slots, sequence = Counter(), [], 0
    for lengths, times in plan(counts, size):
        place = 0
        for length in lengths:
            slots.append((length, used[length], sequence, place))
            used[length] += times
            place += length
        sequence += times
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    keys = table[:, 0] << 50 | table[:, 1]

    def place_of(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        wanted, rank = (np.asarray(a, dtype=np.int64) for a in (lengths, ranks))
        slot = table[np.searchsorted(keys, wanted << 50 | rank, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])],
                                          ["sequence_id", "offset"])

    placed = numbered.join(before, ["length", "pack_task"]).withColumn(
        "slot", F.arrow_udf(place_of, "struct<sequence_id:long, offset:long>")(
            "length", F.col("before") + F.col("pack_rank")))
    return placed.select("own_row", "slot.sequence_id", "slot.offset")
