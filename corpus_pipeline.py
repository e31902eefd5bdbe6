"""Preparation of a training corpus: from raw documents to packed sequences.

Each stage is a function of ``(spark, docs, data_dir)`` and works on all that the one
before it kept. All but the last return the columns of ``documents``. Stages are
written to the shared folder and read again, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm import language_mixture, simhash_tiles, subword_quality
from spokeline.llm.common import prepare, stored
from spokeline.llm.queries import pack_texts

#: Documents with a lower quality score go.
LEAST_QUALITY = 0.3
#: Documents of which known languages explain a smaller share go.
LEAST_EXPLAINED = 0.1


def _with_own_row(docs: DataFrame) -> DataFrame:
    """The text, and the whole row aside, so that no result replaces a column of it."""
    return docs.select("text", F.struct(*docs.columns).alias("own"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on ``labels``, rejects."""
    model = subword_quality.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = subword_quality.score(_with_own_row(docs), model)
    return scored.where(F.col("quality_score") >= LEAST_QUALITY).select("own.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language of the corpus explains.
    Documents may mix languages in any proportion. If none has a ``lang`` to learn from,
    all are kept."""
    model = language_mixture.fit(docs)
    if not model.languages:
        return docs
    found = language_mixture.identify(_with_own_row(docs), model)
    return found.where((F.col("lang_pred") != language_mixture.UNDETERMINED)
                       & (F.col("lang_explained") >= LEAST_EXPLAINED)).select("own.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the smallest id, the first
    of those that repeat it. Rows without an id count as the last of their group. Rows
    that share an id but not their text are different documents."""
    # A number for each row has to be written down, as a second reading may count differently.
    rows = stored(_with_own_row(docs).withColumn("row", F.monotonically_increasing_id()), "numbered_rows")
    key = F.struct(F.col("own.doc_id").isNull().alias("unnamed"), "own.doc_id", "row")
    groups = simhash_tiles.near_duplicates(rows.withColumn("key", key), "key")
    kept = groups.where("key.row = component_id.row").select("key.row")
    return rows.join(kept, "row", "left_semi").select("own.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    prepare(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
