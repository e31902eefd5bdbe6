"""How the sources of each language differ in their use of words.

The corpus is indexed in a single pass. Each task counts terms in memory, by source and by
documents, until a block is full and then spills it as runs in term order, cut into shards
by the term's hash. One task per shard merges the runs of a language with a heap into the
frequencies of the terms that enough documents hold.

Two sources are compared over all these terms. Most terms are missing from most sources and
differ there by one constant, so every pair starts from that constant and each
term then streams its corrections for the pairs in which a source does hold it.

Terms are runs of ASCII letters and all characters beyond ASCII; A-Z are lower-cased. Of
``n`` occurrences of all ``V`` terms, one with ``c`` has the share ``1 + 10**9 * (c + 2) // (n + 2 * V)``, and
shares ``p`` and ``q`` differ by ``(p - q)**2 // (p + q)``. All results are exact integers.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spokeline.llm.common import pieces, prepare, stored, text_slices

#: Counts a task holds before it spills them, at some 150 bytes each.
BLOCK_COUNTS = 1_500_000
#: Cells of the matrix of terms and sources that a task compares at once.
MATRIX_CELLS = 1 << 20

# ASCII letters in lower case, white space for the rest of ASCII, other bytes as they are.
_FOLDED = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
_RUNS = "shard int, runs array<struct<lang: string, source: string, terms: binary, counts: binary>>"


def _add_runs(block: list[list[dict]], lang: str, source: str | None, counts: Counter) -> None:
    """One run for each shard; a source without terms still gets one, to be known."""
    terms = [[] for _ in block]
    for term in sorted(counts):
        terms[zlib.crc32(term) % len(block)].append(term)
    for runs, own in zip(block, terms):
        if own or runs is block[0]:
            runs.append({"lang": lang, "source": source, "terms": b" ".join(own),
                         "counts": np.fromiter(map(counts.__getitem__, own), np.int64, len(own)).tobytes()})


def _index_blocks(batches: Iterator[pa.RecordBatch], shards: int, block_counts: int) -> Iterator[pa.RecordBatch]:
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)
    run = pa.struct([("lang", pa.string()), ("source", pa.string()), ("terms", pa.binary()), ("counts", pa.binary())])

    def spill() -> Iterator[pa.RecordBatch]:
        block = [[] for _ in range(shards)]
        for (lang, source), counts in occurrences.items():
            _add_runs(block, lang, source, counts)
        for lang, counts in documents.items():
            _add_runs(block, lang, None, counts)
        for shard, runs in enumerate(block):
            if runs:
                yield pa.record_batch({"shard": pa.array([shard], pa.int32()), "runs": pa.array([runs], pa.list_(run))})
        occurrences.clear()
        documents.clear()

    for part in text_slices(batches):
        texts = part.column("text").cast(pa.binary())
        for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts):
            own, seen = occurrences[lang, source], set()
            for piece in pieces(text.as_py()):
                terms = piece.translate(_FOLDED).split()
                own.update(terms)
                seen.update(terms)
            documents[lang].update(seen)
        if sum(map(len, occurrences.values())) + sum(map(len, documents.values())) >= block_counts:
            yield from spill()
    yield from spill()


def _run(row: dict) -> Iterator[tuple[bytes, int]]:
    return zip(row["terms"].split(), np.frombuffer(row["counts"], np.int64).tolist())


def _merge_runs(batches: Iterator[pa.RecordBatch], least_documents: int) -> Iterator[pa.RecordBatch]:
    """Blocks ordered by shard to one row for each kept term, with its sources and their
    counts. An empty term, once for each language, names all sources."""
    blocks = (block for batch in batches for block in batch.to_pylist())
    for shard, same in groupby(blocks, itemgetter("shard")):
        languages = defaultdict(list)
        for block in same:
            for run in block["runs"]:
                languages[run["lang"]].append(run)
        for lang, runs in languages.items():
            yield _merge_language(lang, runs, least_documents, not shard)


def _merge_language(lang: str, runs: list[dict], least_documents: int, name_sources: bool) -> pa.RecordBatch:
    in_order = merge(*[_run(r) for r in runs if r["source"] is None])
    kept = {term: Counter() for term, same in groupby(in_order, itemgetter(0))
            if sum(n for _, n in same) >= least_documents}
    if name_sources:
        kept[b""] = Counter({r["source"]: 0 for r in runs if r["source"] is not None})
    for r in runs:
        if r["source"] is not None:
            for term, n in _run(r):
                if term in kept:
                    kept[term][r["source"]] += n
    return pa.record_batch({
        "lang": pa.array([lang] * len(kept), pa.string()), "term": pa.array([t.decode() for t in kept], pa.string()),
        "sources": pa.array([list(c) for c in kept.values()], pa.list_(pa.string())),
        "counts": pa.array([list(c.values()) for c in kept.values()], pa.list_(pa.int64()))})


def term_frequencies(docs: DataFrame, least_documents: int = 10, block_counts: int = BLOCK_COUNTS) -> DataFrame:
    """``lang``, ``term``, ``sources``, ``counts``: the occurrences of each term that at least
    ``least_documents`` of its language hold, for the sources that have any. An empty term names all
    sources of its language.

    There are as many shards as the session has shuffle partitions; each is merged by a
    task that holds its runs.
    """
    spark = docs.sparkSession
    prepare(spark)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    runs = texts.mapInArrow(lambda batches: _index_blocks(batches, shards, block_counts), _RUNS)
    return runs.repartitionById(shards, "shard").sortWithinPartitions("shard").mapInArrow(
        lambda batches: _merge_runs(batches, least_documents),
        "lang string, term string, sources array<string>, counts array<long>")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + 10**9 * counts // totals`` by long division, as the product may exceed 64 bits."""
    found, rest = counts // totals, counts % totals
    for _ in range(3):
        found, rest = found * 1000 + rest * 1000 // totals, rest * 1000 % totals
    return 1 + found


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class _Language:
    """Sums of one language over the terms that a task has seen."""

    def __init__(self, sources: list[str], occurrences: list[int], terms: int):
        self.sources, self.terms = pa.array(sources, pa.string()), terms
        self.totals = np.array(occurrences, np.int64) + 2 * terms
        self.total = sum(occurrences) + 2 * terms
        self.sums = np.zeros((len(sources), len(sources)), np.int64)
        self.named = False
        if terms:
            self.missing = shares(np.int64(2), self.totals)

    def start(self) -> None:
        """Every pair, as if no source held any term."""
        self.named = True
        if self.terms:
            self.sums += np.triu(self.terms * _difference(self.missing[:, None], self.missing), 1)

    def correct(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Add what the terms of these rows change, and return the rows, columns and values
        of those more frequent in a source than in the language."""
        share = shares(counts + 2, self.totals)
        order = np.arange(len(self.sources))
        for s in np.flatnonzero(counts.any(axis=0)):
            held = counts[:, s] > 0
            change = _difference(share[held, s, None], share[held]) - _difference(self.missing[s], self.missing)
            # A pair that both hold is corrected from its first source only.
            self.sums[s] += (change * ((counts[held] == 0) | (order > s))).sum(axis=0)
        whole = shares(counts.sum(axis=1) + 2, np.int64(self.total))[:, None]
        rows, columns = np.nonzero((counts > 0) & (share > whole))
        return rows, columns, _difference(share, whole)[rows, columns]

    def pairs(self, lang: str) -> pa.RecordBatch:
        both = self.sums + self.sums.T
        wanted = ~np.eye(len(both), dtype=bool) & (self.named | (both != 0))
        first, second = np.nonzero(wanted)
        return _found(lang, self.sources.take(pa.array(first)), "pair", self.sources.take(pa.array(second)), both[wanted])


def _found(lang: str, sources: pa.Array, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    fixed = lambda text: pa.array([text] * len(values), pa.string())
    return pa.record_batch({"lang": fixed(lang), "source": sources, "part": fixed(part), "item": items,
                            "value": pa.array(values, pa.int64())})


def _compare(batches: Iterator[pa.RecordBatch], known: dict[str, tuple]) -> Iterator[pa.RecordBatch]:
    languages = {}
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            own = languages.setdefault(lang, None) or _Language(*known[lang])
            languages[lang] = own
            rows = batch.filter(pc.equal(batch.column("lang"), lang))
            if pc.any(pc.equal(rows.column("term"), "")).as_py():
                own.start()
                rows = rows.filter(pc.not_equal(rows.column("term"), ""))
            step = max(1, MATRIX_CELLS // len(own.sources))
            for at in range(0, rows.num_rows, step):
                some = rows.slice(at, step)
                held = some.column("sources")
                counts = np.zeros((some.num_rows, len(own.sources)), np.int64)
                place = np.repeat(np.arange(some.num_rows), np.asarray(pc.list_value_length(held)))
                column = np.asarray(pc.index_in(held.flatten(), own.sources))
                counts[place, column] = np.asarray(some.column("counts").flatten())
                terms, columns, values = own.correct(counts)
                yield _found(lang, own.sources.take(pa.array(columns)), "term", some.column("term").take(pa.array(terms)), values)
    for lang, own in languages.items():
        yield own.pairs(lang)


def audit(docs: DataFrame, least_documents: int = 10, best_terms: int = 10) -> DataFrame:
    """For each ``lang`` and ``source``, how far each other source of the language differs (``part``
    "pair") and the ``best_terms`` terms it favours most against the whole language ("term").

    ``item`` is the other source or the term, ``value`` the difference, ``rank`` counts from 1 by
    descending value, then by item. Null texts, languages and sources count as empty; a source
    without kept terms is compared like any other; repeated rows count each time. No documents give no rows.
    The result holds every pair of sources, so their number has to stay moderate; the
    driver and each task hold their totals.
    """
    frequencies = stored(term_frequencies(docs, least_documents), "term_frequencies")
    terms = {r.lang: r.n for r in frequencies.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("n")).collect()}
    occurrences = (frequencies.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("held"))
                   .groupBy("lang", "held.sources").agg(F.sum("held.counts").alias("n")).collect())
    known = {lang: [[], [], n] for lang, n in terms.items()}
    for row in sorted(occurrences):
        known[row.lang][0].append(row.sources)
        known[row.lang][1].append(row.n)
    shared = docs.sparkSession.sparkContext.broadcast(known)
    found = stored(frequencies.mapInArrow(lambda batches: _compare(batches, shared.value),
                                          "lang string, source string, part string, item string, value long"),
                   "source_differences")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
             .withColumn("rank", F.row_number().over(best)))
    favoured = found.where("part = 'term'").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= best_terms)
    return pairs.unionByName(favoured)
