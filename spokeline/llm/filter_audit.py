"""How filters of a corpus interact: what each one removes at every place of every order.

Filters that reject the same documents hide each other, so their yield depends on the
order they run in. This audit finds once which filters each document fails and derives
all orders from the counts of these combinations.

===  ==================================================================
A    under 100 words
B    under 80 different words in a hundred
C    over 10 of a hundred characters are capital letters A-Z
D    holds one of the characters ``# $ % & * |``
E    the text also belongs to a document with a smaller id
===  ==================================================================

Words are runs without white space (space, tab to carriage return), case counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.common import SLICE_BYTES, pieces, prepare, stored, text_slices

FILTERS = "ABCDE"
#: Most repeated text hashes that are broadcast, at some 40 bytes each.
BROADCAST_HASHES = 1_000_000
#: Copies of one text that are compared in one task.
COPIES_PER_TASK = 4096

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUED = bytes(range(0x80, 0xC0))


def count_words(text: bytes, piece: int = SLICE_BYTES) -> tuple[int, int]:
    """All and different words; a long text is read in pieces."""
    total, different = 0, set()
    for part in pieces(text, piece):
        words = part.split()
        total += len(words)
        different.update(words)
    return total, len(different)


def _failed_alone(text: bytes) -> int:
    """The filters A to D that a text fails, as bits."""
    words, different = count_words(text)
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUED))
    return ((words < 100) | (100 * different < 80 * words) << 1 | (100 * capitals > 10 * characters) << 2
            | (len(text.translate(None, b"#$%&*|")) < len(text)) << 3)


def _failed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        found = []
        for part in text_slices([pa.record_batch({"text": batch})]):
            found += [_failed_alone(t.as_py()) for t in part.column("text").cast(pa.binary())]
        yield pa.array(found, pa.int32())


def _repeats(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows whose very text a row with a smaller id has.

    Only texts whose hash occurs twice are moved, and the side searched for a smaller id
    holds each text once, reduced before it is moved. Many copies of one text are dealt to
    several tasks, each with that one row of the other side.
    """
    hashes = stored(judged.groupBy("text_hash").agg(F.sum("documents").alias("copies")).where("copies > 1"),
                    "repeated_hashes")
    few = hashes.count() <= BROADCAST_HASHES
    rows = (rows.join(F.broadcast(hashes) if few else hashes, "text_hash")
            .withColumn("tasks", F.ceil(F.col("copies") / COPIES_PER_TASK)))
    firsts = (rows.groupBy("text_hash", "text", "tasks").agg(F.min("doc_id").alias("first_id"))
              .withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))))
    dealt = rows.withColumn("task", F.pmod(F.xxhash64("doc_id"), "tasks"))
    same = ((dealt.text_hash == firsts.text_hash) & (dealt.task == firsts.task) & (dealt.text == firsts.text)
            & (firsts.first_id < dealt.doc_id))
    return dealt.join(firsts, same, "left_semi")


def failed_filters(docs: DataFrame, part: str = "lang") -> DataFrame:
    """``doc_id``, ``part``, ``failed`` (bit 0 for filter A to bit 4 for E) and ``documents``,
    the number of rows with this id, part and text.

    A null text counts as empty and a null part as ''. Rows without an id neither are
    repeats nor make others so; nor do rows that share an id. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    judged = stored(rows.select("doc_id", "part", "text_hash", F.arrow_udf(_failed, "int")("text").alias("failed"),
                                F.lit(1).alias("documents")), "failed_alone")
    repeats = _repeats(rows, judged).select("doc_id", "part", "text_hash", F.lit(16).alias("failed"),
                                            F.lit(0).alias("documents"))
    return (judged.unionByName(repeats).groupBy("doc_id", "part", "text_hash")
            .agg(F.bit_or("failed").alias("failed"), F.sum("documents").alias("documents")).drop("text_hash"))


def _bits(condition) -> Column:
    """The bits of the filters for which ``condition``, given a letter, holds."""
    return sum((F.when(condition(f), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))


def audit(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter does at each step of each order, for each part of the corpus.

    ``labels`` has ``doc_id`` and ``quality`` and ``toxic``, each 0, 1 or null; of repeated ids the
    greater values count. An empty table of documents gives no rows. Columns: ``part``,
    ``filter_order``, ``step``; the documents ``kept`` after it, ``removed`` by it, ``redundant``
    (failing it but removed earlier), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` (removed with that label); and ``shapley``, all that the
    step's filter removes over all orders.
    """
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    combinations = (failed_filters(docs, part).join(known, "doc_id", "left").groupBy("part", "failed")
                    .agg(F.sum("documents").alias("n"),
                         F.sum(F.when(F.col("quality") == 1, F.col("documents")).otherwise(0)).alias("good"),
                         F.sum(F.when(F.col("toxic") == 1, F.col("documents")).otherwise(0)).alias("toxic")))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = (combinations.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("own", _bits(lambda f: F.substring("filter_order", F.col("step"), F.lit(1)) == f))
             .withColumn("before", _bits(lambda f: F.instr("filter_order", f) < F.col("step"))))
    failed, own, before = F.col("failed"), F.col("own"), F.col("before")
    fails, still_there = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) == 0
    total = lambda column, condition: F.sum(F.when(condition, F.col(column)).otherwise(0))
    # Each of the filters that a document fails comes first in as many orders.
    share = F.lit(120) / F.bit_count("failed")
    return steps.groupBy("part", "filter_order", "step").agg(
        total("n", still_there & ~fails).alias("kept"), total("n", fails & still_there).alias("removed"),
        total("n", fails & ~still_there).alias("redundant"), total("n", failed == own).alias("unique_fails"),
        total("good", fails & still_there).alias("good_lost"), total("toxic", fails & still_there).alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * share.cast("long")).otherwise(0)).alias("shapley"))
