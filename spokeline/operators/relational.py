"""Relational building blocks: renames, conforming to a schema, first row per key,
key checks, dense numbering and unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.session import shared_root


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, keeping order and every other column."""
    return df.withColumnsRenamed(mapping)


def landed_once(df: DataFrame) -> DataFrame:
    """Drop rows landed twice. Rows equal in (src_file, src_row) are whole
    copies, so a plain ``distinct`` keeps one of each; it runs as a hash
    aggregation on the row itself, with a map-side partial step."""
    return df.distinct()


def conform(df: DataFrame, schema: T.StructType, ignore_case: bool = True) -> DataFrame:
    """Select ``df`` into ``schema`` by column name.

    Target columns missing from ``df`` become typed NULLs; a ``df`` column with
    no target column is an error. Names match ignoring case by default, and the
    result is spelled as the target spells it.
    """
    norm = (lambda s: s.lower()) if ignore_case else (lambda s: s)
    by_name = {norm(c): c for c in df.columns}
    targets = {norm(f.name) for f in schema.fields}
    unknown = [c for c in df.columns if norm(c) not in targets]
    if unknown:
        raise ValueError(f"columns not in the target table: {unknown}")
    cols = []
    for field in schema.fields:
        src = by_name.get(norm(field.name))
        value = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def first_per_key(df: DataFrame, keys: list[str], order_by: list[str],
                  columns: list[str] | None = None) -> DataFrame:
    """One whole row per key: the first by ``order_by`` (ascending).

    Implemented as ``min(struct(order..., columns...))`` per key, a plain
    aggregation with a map-side partial step: a hot key (a best-selling
    product, the guest account) is reduced inside each map task before the
    shuffle, instead of landing whole in one window partition. Ties on
    ``order_by`` are broken by the remaining columns, so the result is
    deterministic.
    """
    columns = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    carried = [c for c in columns if c not in order_by]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)],
                      *[F.col(c).alias(f"v{i}") for i, c in enumerate(carried)])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    out = [F.col(k) for k in keys]
    for c in columns:
        if c in order_by:
            out.append(F.col(f"_first.o{order_by.index(c)}").alias(c))
        else:
            out.append(F.col(f"_first.v{carried.index(c)}").alias(c))
    return agg.select(*out)


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows where every listed column is not NULL."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return df.where(cond)


def key_violations(df: DataFrame, key: Column | str, name: str = "key_value") -> DataFrame:
    """Key values that break a unique, non-NULL key: NULL keys and repeated keys,
    with the number of rows holding each."""
    key_col = key if isinstance(key, Column) else F.col(key)
    counted = df.groupBy(key_col.alias(name)).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where(F.col(name).isNull() | (F.col("row_count") > 1))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    if not frames:
        raise ValueError("union_all needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b), frames)


def dense_index(df: DataFrame, order_by: list[str], name: str = "index") -> DataFrame:
    """Number rows densely from 0 in ``order_by`` order, across the cluster.

    The rows are checkpointed to the shared folder, as range partitioning reads them
    twice, then range-partitioned and sorted, checkpointed again (so partitions are
    stable), counted per partition, and each row gets its partition's offset plus its
    position inside the partition. Only the per-partition counts reach the driver.
    """
    spark = df.sparkSession
    shared_root(spark)
    ordered = (df.checkpoint(eager=True).repartitionByRange(*order_by).sortWithinPartitions(*order_by)
               .checkpoint(eager=True))
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    counts = sorted((r["_pid"], r["n"]) for r in
                    tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offset_df), "_pid")
            .withColumn(name, (F.col("_offset") + position).cast("long"))
            .drop("_pid", "_mid", "_offset"))
