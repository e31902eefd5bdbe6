"""Model features: category vocabularies, one-hot indicator maps, exact medians,
feature arrays and seeded exact-size splits."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spokeline.operators.ranks import values_at_ranks
from spokeline.session import shared_root


def category_vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sorted distinct non-NULL values of each column, in one pass.

    Rows ``(column_name, value, position)``; position is the 1-based rank of
    the value by Unicode code point (Spark compares strings by UTF-8 bytes,
    which orders them by code point). Distinct values are found with a partial
    aggregation, so only the distinct values are shuffled.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("kv")).select("kv.*")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.withColumn("position", F.row_number().over(w).cast("int"))


def collect_vocabulary(vocabulary: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Bring a vocabulary table to the driver, which names the indicators from it."""
    out = {c: [] for c in columns}
    for r in vocabulary.collect():
        out[r["column_name"]].append((r["position"], r["value"]))
    return {c: [v for _, v in sorted(vals)] for c, vals in out.items()}


def indicator_map(column, values: list[str]) -> Column:
    """A ``map<string,int>`` with one entry per vocabulary value, in order:
    1 where the column equals the key exactly, else 0 (NULL gives all zeros)."""
    c = column if isinstance(column, Column) else F.col(column)
    if not values:
        return F.create_map().cast("map<string,int>")
    keys = F.lit(values)
    return F.map_from_arrays(keys, F.transform(keys, lambda v: F.when(c == v, 1).otherwise(0)))


def one_hot(df: DataFrame, vocabulary: dict[str, list[str]]) -> DataFrame:
    """Replace each vocabulary column by its indicator map, in place."""
    return df.withColumns({c: indicator_map(c, vals) for c, vals in vocabulary.items()})


def indicator_names(vocabulary: dict[str, list[str]]) -> list[str]:
    """Indicator column names ``<column>_<value>`` in indicator order."""
    return [f"{c}_{v}" for c, vals in vocabulary.items() for v in vals]


def spread_indicators(df: DataFrame, vocabulary: dict[str, list[str]]) -> DataFrame:
    """Spread indicator maps into int columns named ``<column>_<value>``, placed
    last in indicator order; a name already taken gets a numeric suffix."""
    taken = {c.lower() for c in df.columns if c not in vocabulary}
    cols = [F.col(f"`{c}`") for c in df.columns if c not in vocabulary]
    for c, vals in vocabulary.items():
        for v in vals:
            name, k = f"{c}_{v}", 1
            while name.lower() in taken:
                k += 1
                name = f"{c}_{v}_{k}"
            taken.add(name.lower())
            cols.append(F.col(c).getItem(v).cast("int").alias(name))
    return df.select(*cols)


def lower_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact lower median of each column: the value at rank ceil(m/2) of its m
    non-NULL values sorted ascending (None when a column is all NULL).

    All columns are found together, and none is sorted or gathered whole.
    """
    found = values_at_ranks(df, columns, lambda n: [-(-n // 2)])
    return {c: values[0] if values else None for c, values in found.items()}


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate medians (rank error about 1/accuracy of the count), one pass."""
    aggs = [F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in columns]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("median"))
        for c in columns])).alias("kv")).select("kv.*")


def feature_array(df: DataFrame, numeric: list[str], vocabulary: dict[str, list[str]],
                  medians: dict[str, float | None]) -> Column:
    """``array<double>``: numeric columns (NULL filled with its median), then the
    indicators of each vocabulary column in order (the order of its map's entries)."""
    parts = [F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c)).cast("double"))
             for c in numeric]
    return F.concat(F.array(*parts), *[F.map_values(c).cast("array<double>") for c in vocabulary])


def _order_hash(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("long"), key.cast("long"))


def exact_fraction_cut(df: DataFrame, key: str, fraction: float, seed: int,
                       bucket_bits: int = 16) -> Column:
    """A predicate true on exactly ceil(fraction * n) of the distinct keys of ``df``.

    Keys are ordered by a seeded 64-bit hash of the key (ties by the key); the
    first ceil(fraction * n) are chosen. Which keys is a function of the seed
    and the key only, independent of partitioning or order. The order is
    found without a global sort: keys are counted per hash bucket (2**bits
    buckets, a small table), the bucket holding the cut is located from running
    counts, and only that bucket is ranked to find the exact threshold. The
    hashed distinct keys are checkpointed once to the shared folder, so both
    passes read them back instead of recomputing the distinct.
    """
    keys = df.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    h = _order_hash(F.col("_k"), seed)
    shared_root(df.sparkSession)
    hashed = keys.select("_k", h.alias("_h"),
                         F.shiftright(h, 64 - bucket_bits).alias("_b")).checkpoint(eager=True)
    counts = sorted((r["_b"], r["n"]) for r in
                    hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    total = sum(n for _, n in counts)
    want = math.ceil(fraction * total - 1e-9)
    if want <= 0:
        return F.lit(False)
    if want >= total:
        return F.col(key).isNotNull()
    running, cut_bucket, need = 0, None, 0
    for b, n in counts:
        if running + n >= want:
            cut_bucket, need = b, want - running
            break
        running += n
    ranked = (hashed.where(F.col("_b") == cut_bucket)
              .withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy("_h", "_k")))
              .where(F.col("_r") == need).select("_h", "_k").collect())
    th, tk = ranked[0]["_h"], ranked[0]["_k"]
    hk = _order_hash(F.col(key), seed)
    return (hk < F.lit(th)) | ((hk == F.lit(th)) & (F.col(key).cast("long") <= F.lit(tk)))


def split_flag(df: DataFrame, key: str, test_fraction: float = 0.4, seed: int = 0,
               name: str = "is_test") -> DataFrame:
    """Add ``is_test``: exactly ceil(test_fraction * n) distinct keys are test keys."""
    return df.withColumn(name, exact_fraction_cut(df, key, test_fraction, seed))
