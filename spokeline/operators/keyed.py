"""Keyed loads into warehouse tables: upsert (type 1), insert-if-absent (type 0
and facts) and the audit stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.util import zoneless
from spokeline.operators.relational import first_per_key


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if value is None:
        value = dt.datetime.now().replace(microsecond=0)
    return zoneless(value)


def stamp_insert(df: DataFrame, load_ts=None) -> DataFrame:
    """Set ``create_dt`` and ``update_dt`` of new rows to the load time.

    ``load_ts`` is a timestamp (one value for the whole load; default now) or a
    Column such as each row's delivery time.
    """
    ts = _ts(load_ts)
    return df.withColumns({"create_dt": ts, "update_dt": ts})


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], load_ts=None,
           attributes: list[str] | None = None, create_ts=None) -> DataFrame:
    """Merge ``batch`` into ``target`` (type 1).

    A matched key takes every batch attribute, even NULL or unchanged, keeps its
    ``create_dt`` and gets ``update_dt`` = load time. New keys are inserted with
    both stamps = load time; target keys not in the batch stay as they are.
    The batch must hold one row per key. The side is chosen by which row is
    present, never by ``coalesce`` of values, so a NULL attribute overwrites.
    ``load_ts`` may be a literal or a column of ``batch``; ``create_ts``
    (default ``load_ts``) is the creation stamp of inserted keys, for a batch
    that merges several deliveries.
    """
    attributes = attributes or [c for c in batch.columns if c not in keys
                                and c not in ("create_dt", "update_dt")]
    stamped = (batch.withColumn("_load_ts", _ts(load_ts))
               .withColumn("_create_ts", _ts(create_ts) if create_ts is not None else F.col("_load_ts"))
               .withColumn("_in_batch", F.lit(True)))
    b = stamped.select(*keys, *[F.col(a).alias(f"_b_{a}") for a in attributes],
                       "_load_ts", "_create_ts", "_in_batch")
    t = target.select(*keys, *attributes, "create_dt", "update_dt")
    joined = t.join(b, keys, "full")
    in_batch = F.col("_in_batch").isNotNull()
    out = [F.col(k) for k in keys]
    out += [F.when(in_batch, F.col(f"_b_{a}")).otherwise(F.col(a)).alias(a) for a in attributes]
    out += [F.when(in_batch & F.col("create_dt").isNull(), F.col("_create_ts"))
            .otherwise(F.col("create_dt")).alias("create_dt"),
            F.when(in_batch, F.col("_load_ts")).otherwise(F.col("update_dt")).alias("update_dt")]
    return joined.select(*out)


def new_rows(target: DataFrame, batch: DataFrame, keys: list[str],
             order_by: list[str] | None = None,
             broadcast_limit_bytes: int | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target``, first per key by ``order_by``.

    Only the key columns of the target are read. A plain ``batch LEFT ANTI
    target`` must build its hash side from the target, so a large stored table
    would be shuffled on every load. Instead the stored keys are first
    semi-joined with the batch's distinct keys, which stream the target past
    the batch keys, then the batch is anti-joined with that small result. With
    ``broadcast_limit_bytes`` the batch keys are counted and broadcast when their
    size fits the limit (no shuffle of the target at all); beyond it the join is
    left to the planner. Cache ``batch`` if it is expensive: it is read again.
    """
    if order_by:
        batch = first_per_key(batch, keys, order_by)
    batch_keys = batch.select(*keys).distinct()
    if broadcast_limit_bytes is not None:
        n = batch_keys.count()
        if n * 16 * len(keys) <= broadcast_limit_bytes:
            batch_keys = F.broadcast(batch_keys)
    stored = target.select(*keys).join(batch_keys, keys, "left_semi")
    return batch.join(stored, keys, "left_anti")


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str],
                     order_by: list[str] | None = None, load_ts=None) -> DataFrame:
    """The target with the batch's new keys added (stored rows never change).

    Repeats inside the batch are skipped: the first row per key by
    ``order_by`` wins. New rows are stamped with ``load_ts``.
    """
    added = stamp_insert(new_rows(target, batch, keys, order_by), load_ts)
    return target.unionByName(added.select(*target.columns))
