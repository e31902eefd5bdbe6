"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.common import prepare, stored, text_slices
from spokeline.llm.components import connected_components, smallest_reachable

SEED = 42
# Fingerprints in one strip. A task holds two strips at a time.
STRIP = 1 << 15
# Fingerprints in one tile, the unit that is compared or skipped.
TILE = 512


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text: each bit is set if most shingle hashes have it set.

    A-Z are lower-cased and words split at ASCII white space. A text with fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = list(accumulate(map(len, words), lambda at, n: at + n + 1, initial=0))
    digest, seed = xxhash.xxh64_intdigest, SEED
    hashes = np.array([digest(line[a:b - 1], seed) for a, b in zip(starts, starts[shingle_words:])]
                      or [digest(line, seed)], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[part:part + (1 << 14)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """The id of each row and its 64-bit ``fingerprint`` (null text counts as empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = [fingerprint(text or b"", shingle_words)
                     for text in part.column("text").cast(pa.binary()).to_pylist()]
            yield pa.record_batch({"id": part.column("id"),
                                   "fingerprint": np.array(found, dtype=np.uint64).view(np.int64)})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, fingerprint long")
            .withColumnRenamed("id", id_column))


def _tiles(prints: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Order fingerprints by the population counts of their four quarters and cut
    them into tiles; also the least and greatest counts of each tile."""
    counts = np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int16)
    order = np.lexsort(counts.T)
    prints, counts = prints[order], counts[order]
    cuts = np.arange(0, len(prints), TILE)
    return (prints, np.split(prints, cuts[1:]),
            np.minimum.reduceat(counts, cuts), np.maximum.reduceat(counts, cuts))


def close_pairs(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of ``left`` and ``right`` connected by steps
    of at most ``max_bits`` differing bits, at most a few per fingerprint.

    Two fingerprints differ in at least as many bits as their quarters' population
    counts do in total, so tile pairs whose counts lie further apart are skipped.
    """
    _, a_tiles, a_low, a_high = _tiles(left)
    _, b_tiles, b_low, b_high = _tiles(right)
    nodes, roots = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for i, tile in enumerate(a_tiles):
        gap = np.maximum(0, np.maximum(b_low - a_high[i], a_low[i] - b_high)).sum(axis=1)
        found = []
        for j in np.flatnonzero(gap <= max_bits):
            near = np.bitwise_count(tile[:, None] ^ b_tiles[j][None, :]) <= max_bits
            x, y = np.nonzero(near)
            found.append((tile[x], b_tiles[j][y]))
        if found:
            # Only a spanning forest of what is linked so far is carried on.
            x, y = (np.concatenate(side).view(np.int64) for side in zip(*found))
            apart = x != y
            nodes, roots = smallest_reachable(np.concatenate([nodes, x[apart]]),
                                              np.concatenate([roots, y[apart]]))
            moved = nodes != roots
            nodes, roots = nodes[moved], roots[moved]
    return nodes, roots


def close_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links between distinct values of ``fingerprint``, enough to connect all that
    lie within ``max_bits`` of each other.

    Fingerprints are dealt to strips by population count. Only strips whose counts
    differ by ``max_bits`` or less meet, each pair of strips in one row.
    """
    sizes = dict(prints.groupBy(F.bit_count("fingerprint")).count().collect())
    first = [0]
    for ones in range(65):
        first.append(first[-1] + -(-sizes.get(ones, 0) // STRIP))
    at = lambda column, table: F.element_at(F.array(*map(F.lit, table)), column + 1)
    ones = F.bit_count("fingerprint")
    strips = (prints.select("fingerprint", ones.alias("ones"))
              .withColumn("strip", at(F.col("ones"), first) + F.pmod(
                  F.xxhash64("fingerprint"), at(F.col("ones"), first[1:]) - at(F.col("ones"), first)))
              .groupBy("strip", "ones").agg(F.collect_list("fingerprint").alias("prints")))
    lowest = [first[max(0, n - max_bits)] for n in range(65)]
    beyond = [first[min(65, n + max_bits + 1)] for n in range(65)]
    meetings = (strips.withColumn("other", F.explode(F.sequence(
                    at(F.col("ones"), lowest), at(F.col("ones"), beyond) - 1)))
                .groupBy(F.least("strip", "other").alias("a"), F.greatest("strip", "other").alias("b"))
                .agg(F.collect_list("prints").alias("sides")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column("sides"):
                sides = [np.asarray(side.values).view(np.uint64) for side in row.values]
                nodes, roots = close_pairs(sides[0], sides[-1], max_bits)
                yield pa.record_batch({"left": nodes, "right": roots})

    return meetings.select("sides").mapInArrow(compare, "left long, right long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The ``fingerprint`` of each row and its group: ``component_id``, the smallest
    id it reaches by steps between fingerprints of ``max_bits`` differing bits or less.

    Returns one row per input row, with those three columns. Rows without words
    have fingerprint 0 and are linked like all others. Equal fingerprints are
    compared once, so groups of copies of any size cost nothing more.
    """
    prepare(docs.sparkSession)
    prints = stored(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")),
                      "distinct_fingerprints")
    moved = connected_components(close_links(distinct, max_bits))
    grouped = (distinct.join(moved.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.join(firsts, "component").select("fingerprint", "component_id"),
                   "fingerprint_groups")
    return prints.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")
