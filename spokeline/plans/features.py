"""From the warehouse to model input: the feature table and its encoding.

One feature row per labelled transaction of a stored customer: the order
channel as the label and the customer's coded attributes as features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline import schemas as S
from spokeline.functions.casts import strict_integer
from spokeline.functions.codes import age_days, boolean_code, prefix_code, value_code
from spokeline.operators import features as FE
from spokeline.operators.relational import conform, require_not_null
from spokeline.sources.tables import TableStore

FEATURE_COLUMNS = ["transaction_id", "online_order", "gender",
                   "past_3_years_bike_related_purchases", "age", "owns_car",
                   "job_industry_category", "wealth_segment"]
ENCODED_COLUMNS = ["transaction_id", "online_order", *S.NUMERIC_FEATURES, *S.CATEGORY_FEATURES]


def fact_dimension_join(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored transactions joined to stored customers on the integer id; orphans drop.

    The customer side is a dimension with one row per key. Adaptive execution
    broadcasts it when its measured size is small and otherwise splits the
    partitions of hot customer ids (the guest account) in the sort-merge join.
    """
    t = transactions.select("transaction_id", "customer_id", "transaction_date", "online_order")
    c = customers.select("customer_id", "gender", "past_3_years_bike_related_purchases", "dob",
                         "job_industry_category", "wealth_segment", "owns_car")
    return t.join(c, "customer_id", "inner")


def feature_rows(transactions: DataFrame, customers: DataFrame, as_of: dt.date | str | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One model row per joined transaction with a typed online flag and a coded
    gender. Cancelled orders stay. A non-integer purchase count fails the job.
    ``keep`` names further columns, such as ``customer_id``, to put first."""
    joined = fact_dimension_join(transactions, customers)
    coded = joined.select(
        *keep, "transaction_id",
        boolean_code("online_order").alias("online_order"),
        prefix_code("gender").alias("gender"),
        strict_integer("past_3_years_bike_related_purchases",
                       "past_3_years_bike_related_purchases", "int")
        .alias("past_3_years_bike_related_purchases"),
        age_days("dob", as_of).alias("age"),
        value_code("owns_car").alias("owns_car"),
        "job_industry_category", "wealth_segment")
    return require_not_null(coded, ["online_order", "gender"])


def full_refresh(store: TableStore, name: str, rows: DataFrame, schema=S.ML_DATA) -> DataFrame:
    """Replace every row of a fixed-schema table with ``rows`` and read it back."""
    store.replace(name, conform(rows, schema))
    return store.read(name)


def feature_vocabulary(features: DataFrame) -> dict[str, list[str]]:
    """Sorted distinct values of the category features over all feature rows."""
    vocab = FE.category_vocabulary(features, S.CATEGORY_FEATURES)
    return FE.collect_vocabulary(vocab, S.CATEGORY_FEATURES)


def encode_features(features: DataFrame, vocabulary: dict[str, list[str]]) -> DataFrame:
    """Feature rows with each category column replaced by its indicator map."""
    return FE.one_hot(features.select(*ENCODED_COLUMNS), vocabulary)


def vocabulary_frame(spark, vocabulary: dict[str, list[str]]) -> DataFrame:
    rows = [(c, v, i + 1) for c, vals in vocabulary.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "column_name string, value string, position int")


def store_encoded(store: TableStore, features: DataFrame) -> tuple[DataFrame, dict]:
    """Replace ``ml_data_transformed`` with the encoded rows and keep the
    vocabulary beside them; returns the stored table and the vocabulary."""
    vocabulary = feature_vocabulary(features)
    store.replace("ml_data_transformed", encode_features(features, vocabulary))
    store.replace("ml_vocabulary", vocabulary_frame(features.sparkSession, vocabulary))
    return store.read("ml_data_transformed"), vocabulary


def assembled(encoded: DataFrame, vocabulary: dict[str, list[str]]) -> DataFrame:
    """Encoded rows as ``(transaction_id, features array<double>, label double)``;
    a NULL feature takes the exact lower median of its column."""
    medians = FE.lower_medians(encoded, S.NUMERIC_FEATURES)
    feats = FE.feature_array(encoded, S.NUMERIC_FEATURES, vocabulary, medians)
    return encoded.select("transaction_id", feats.alias("features"),
                          F.col("online_order").cast("double").alias("label"))
