"""What customers' stored orders say about their habits, and about each other's."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spokeline.session import ship_package

#: One account that stands for all who buy without an account of their own.
GUEST_ACCOUNT = 1
RECENT_DAYS = 90
_PAST = "array<struct<past_orders: long, past_orders_90: long, days_since_last: int, past_online_share: double>>"


def also_bought(transactions: DataFrame, partners: int = 5, least_common: int = 2) -> DataFrame:
    """For each product the ``partners`` others whose buyers overlap most with its own.

    ``common`` customers bought both products, and ``similarity`` is their share of all who bought
    either. Cancelled orders and the guest account don't count, nor do pairs with fewer than
    ``least_common`` buyers. Pairs are counted where a customer's products lie, so only sums
    for each pair of products are moved.
    """
    kept = F.coalesce(F.lower(F.trim("order_status")) != "cancelled", F.lit(True)) & (F.col("customer_id") != GUEST_ACCOUNT)
    bought = transactions.where(kept).select("customer_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    other = bought.withColumnRenamed("product_id", "other_product_id")
    pairs = (bought.join(other, "customer_id").where("product_id <> other_product_id")
             .groupBy("product_id", "other_product_id").agg(F.count("*").alias("common")).where(F.col("common") >= least_common))
    known = pairs.join(buyers, "product_id").join(
        buyers.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers")), "other_product_id")
    similar = known.withColumn("similarity", F.col("common") / (F.col("buyers") + F.col("other_buyers") - F.col("common")))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("common"), "other_product_id")
    return (similar.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= partners)
            .select("product_id", "rank", "other_product_id", "common", "similarity"))


def _past_of(days: np.ndarray, loads: np.ndarray, orders: np.ndarray, known: np.ndarray, online: np.ndarray) -> list[np.ndarray]:
    """What each of a customer's days and loads could know of the days before it.

    ``orders``, those of ``known`` channel and those ``online`` are summed over a grid of days and loads,
    where the past of a cell is the corner of earlier days and the same or earlier loads.
    """
    day, row = np.unique(days, return_inverse=True)
    load, column = np.unique(loads, return_inverse=True)
    grid = np.zeros((3, len(day) + 1, len(load)), np.int64)
    np.add.at(grid, (slice(None), row + 1, column), np.stack([orders, known, online]))
    up_to = grid.cumsum(axis=2)
    past = up_to.cumsum(axis=1)
    before, of_known, of_online = past[:, row, column]
    recent = before - past[0, np.searchsorted(day, days - RECENT_DAYS), column]
    last = np.maximum.accumulate(np.where(up_to[0] > 0, np.arange(len(day) + 1)[:, None], 0), axis=0)[row, column]
    since = np.where(last > 0, days - day[last - 1], -1)
    share = np.divide(of_online, of_known, out=np.full(len(days), -1.0), where=of_known > 0)
    return [before, recent, since, share]


def _histories(cells: pa.Array) -> pa.Array:
    sizes = np.asarray(cells.value_lengths(), dtype=np.int64)
    ends = np.cumsum(sizes)
    columns = [np.asarray(c.cast(pa.int64())) for c in cells.flatten().flatten()]
    parts = [_past_of(*[c[end - size:end] for c in columns]) for size, end in zip(sizes, ends)]
    found = [np.concatenate(p) for p in zip(*parts)] or [np.zeros(0)] * 4
    rows = pa.StructArray.from_arrays(
        [pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()),
         pa.array(found[2].astype(np.int32), mask=found[2] < 0), pa.array(found[3], mask=found[3] < 0)],
        ["past_orders", "past_orders_90", "days_since_last", "past_online_share"])
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), rows)


def order_history(transactions: DataFrame) -> DataFrame:
    """Each order with what its customer had ordered before, as known when it was loaded.

    The past are the customer's orders of earlier days that came with the same or an earlier
    delivery: their number, the number within 90 days, days since the last, and the share
    ordered online. Orders without a date have NULL in all four. A customer's orders are first
    summed by day and delivery, so even the guest account is a table the size of the calendar.
    """
    ship_package(transactions.sparkSession)
    place = ["customer_id", "transaction_date", "create_dt"]
    cells = (transactions.where("transaction_date IS NOT NULL").groupBy(*place)
             .agg(F.count("*").alias("orders"), F.count("online_order").alias("known"), F.count_if("online_order").alias("online")))
    cell = F.struct(F.unix_date("transaction_date").alias("day"), F.unix_micros(F.col("create_dt").cast("timestamp")).alias("load"),
                    "orders", "known", "online", "transaction_date", "create_dt")
    customers = cells.groupBy("customer_id").agg(F.collect_list(cell).alias("cells"))
    counts = F.transform("cells", lambda c: F.struct(*[c[n].cast("long").alias(n) for n in ("day", "load", "orders", "known", "online")]))
    past = customers.withColumn("past", F.arrow_udf(_histories, _PAST)(counts)).select(
        "customer_id", F.explode(F.arrays_zip("cells", "past")).alias("c")).select(
        "customer_id", "c.cells.transaction_date", "c.cells.create_dt", "c.past.*")
    return transactions.select("transaction_id", *place).join(past, place, "left").drop(*place)
