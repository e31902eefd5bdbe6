"""The corpus operators applied to whole tables: each job takes
``(spark, data_dir)`` and returns one row for each row it judges."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm import (byte_bpe, exact_fit_packing, filter_audit, grid_join, language_mixture,
                           maxent_scoring, norm_buckets, record_chunks, simhash_tiles, source_divergence,
                           subword_quality, toxicity, url_filter)
from spokeline.llm.common import fold

URL_RULES = (
    url_filter.Rule(url_filter.ALLOW, "com", "/"),
    url_filter.Rule(url_filter.BLOCK, "example.com", "/en/"),
    url_filter.Rule(url_filter.ALLOW, "www.example.com", "/en/"),
    url_filter.Rule(url_filter.BLOCK, "net", "/es/"),
    url_filter.Rule(url_filter.BLOCK, "net", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by SimHash of four-word shingles."""
    found = simhash_tiles.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, learned from three quarters of those labelled."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    model = language_mixture.fit(docs.where("not held_out"))
    return language_mixture.identify(docs, model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "languages")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of those labelled."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    labels = _table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    model = subword_quality.fit(docs, labels)
    return subword_quality.score(docs, model).select(
        "doc_id", "held_out", F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each crawled page, by its address."""
    return url_filter.judge(_table(spark, data_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "difference")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"],
                                             "byte_bpe_multi_50k.tiktoken"))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks).drop("text"), ranks)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    return pack_texts(_table(spark, data_dir, "documents"), tokenizer_dir)


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The packing of any documents, with a checksum of each piece's token ids."""
    ranks = exact_fit_packing.read_byte_level_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = exact_fit_packing.cut(docs, ranks)
    return exact_fit_packing.pack(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings that share a label."""
    found = grid_join.near_duplicates(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, by the inner
    product of vectors rounded down to 64ths."""
    scaled = _table(spark, data_dir, "embeddings").select("vec_id", F.transform(
        F.col("embedding").cast("array<double>"),
        # Rounding makes integers of components that are not finite.
        lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * 64).cast("double"))
    ).alias("embedding"))
    found = norm_buckets.top_k(scaled.where("vec_id % 20 = 0"), scaled, 20)
    return found.withColumn("score", F.col("score").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as found in WARC archives that were written from the table and read back."""
    chunks = record_chunks.archive_and_read(_table(spark, data_dir, "pages"))
    return record_chunks.record_summary(chunks).withColumnRenamed("record_id", "page_id")


def text_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "text")
    model, counts = maxent_scoring.fit(docs.where("not held_out"))
    return maxent_scoring.score(docs, model, counts).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove in each language, in each of their 120 orders."""
    return filter_audit.audit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from four fifths of those labelled."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    labels = _table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    return toxicity.score(docs, toxicity.fit(docs, labels)).select(
        "doc_id", "held_out", F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ from one another, and each one's favoured terms."""
    return source_divergence.audit(_table(spark, data_dir, "documents"))
