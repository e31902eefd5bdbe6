"""Data-quality reports over the landed sheets and the warehouse.

They size and explain what the loads do: repeated keys, late lines, address
fan-out, conflicting product lines, values that fail typing, orphans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spokeline import schemas as S
from spokeline.functions.casts import (integer_text, safe_boolean, safe_date, safe_real,
                                       strict_integer)
from spokeline.operators.relational import first_per_key, key_violations, landed_once
from spokeline.plans.warehouse import BROADCAST_LIMIT_BYTES


def delivery_load_summary(sheet: DataFrame) -> DataFrame:
    """Per delivery: files, distinct lines, lines that are the first of their
    transaction id in load order (inserted) and the rest (repeats)."""
    lines = landed_once(sheet.select("transaction_id", *S.LOAD_ORDER)).select(
        strict_integer("transaction_id", "transaction_id").alias("transaction_id"),
        *S.LOAD_ORDER)
    per_delivery = lines.groupBy("extracted_at").agg(
        F.count_distinct("src_file").alias("files"), F.count(F.lit(1)).alias("lines"))
    firsts = first_per_key(lines, ["transaction_id"], S.LOAD_ORDER, S.LOAD_ORDER)
    inserted = firsts.groupBy("extracted_at").agg(F.count(F.lit(1)).alias("inserted"))
    out = per_delivery.join(inserted, "extracted_at", "left")
    return out.select("extracted_at", "files", "lines",
                      F.coalesce("inserted", F.lit(0)).alias("inserted"),
                      (F.col("lines") - F.coalesce("inserted", F.lit(0))).alias("repeats"))


def late_lines_report(sheet: DataFrame, late_days: int = 30) -> DataFrame:
    """Per delivery: lines, undated lines, lines dated more than ``late_days``
    before the delivery day, and the largest lag in days."""
    lines = landed_once(sheet.select("transaction_date", *S.LOAD_ORDER)).select(
        "extracted_at", safe_date("transaction_date").alias("d"))
    lag = F.datediff(F.to_date("extracted_at"), F.col("d"))
    return lines.groupBy("extracted_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("d").isNull()).alias("undated"),
        F.count_if(lag > late_days).alias("late_30"),
        F.max(lag).cast("int").alias("max_lag_days"))


def address_fanout(demographic: DataFrame, addresses: DataFrame) -> DataFrame:
    """Customer listings (id text, delivery) with no address or several
    addresses in the same delivery."""
    listings = demographic.select("customer_id", "extracted_at").distinct()
    counts = (landed_once(addresses.select("customer_id", *S.LOAD_ORDER))
              .groupBy("customer_id", "extracted_at")
              .agg(F.count(F.lit(1)).alias("n")))
    joined = listings.join(counts, ["customer_id", "extracted_at"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return joined.select("customer_id", "extracted_at", n.alias("n_addresses")).where(n != 1)


def product_attribute_conflicts(sheet: DataFrame) -> DataFrame:
    """(product, delivery) pairs whose lines disagree on any attribute.

    Lines are reduced to distinct attribute tuples per pair first (a partial
    aggregation, so best-selling products do not crowd one task); the
    least and greatest value of each attribute are then compared over those few tuples.
    """
    lines = landed_once(sheet.select("product_id", *S.PRODUCT_ATTRIBUTES, *S.LOAD_ORDER)).select(
        strict_integer("product_id", "product_id").alias("product_id"), "extracted_at",
        *S.PRODUCT_ATTRIBUTES)
    tuples = lines.groupBy("product_id", "extracted_at", *S.PRODUCT_ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("n"))
    per_pair = tuples.groupBy("product_id", "extracted_at").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("variants"),
        reduce(lambda a, b: a | b, [F.min(a) != F.max(a) for a in S.PRODUCT_ATTRIBUTES]).alias("conflict"))
    return per_pair.where("conflict").select("product_id", "extracted_at",
                                           F.col("lines").cast("long"),
                                           F.col("variants").cast("long"))


def transaction_id_conflicts(sheet: DataFrame) -> DataFrame:
    """Transaction ids on two or more distinct lines, the first line in load
    order, and whether all copies agree on the other twelve sheet columns.

    Ids on several rows are found on the id column alone, and only their lines are compared.
    While these ids are few enough to be sent to every task, no other line is moved.
    """
    others = [c for c in S.TRANSACTION_SHEET_COLUMNS if c != "transaction_id"]
    number = strict_integer("transaction_id", "transaction_id")
    # Some are there only because a line landed twice; they drop out below.
    repeated = sheet.groupBy(number.alias("_id")).count().where("count > 1").select("_id").persist()
    if repeated.count() * 16 <= BROADCAST_LIMIT_BYTES:
        repeated = F.broadcast(repeated)
    lines = landed_once(sheet.join(repeated, number == F.col("_id"), "left_semi")).select(
        number.alias("transaction_id"), F.struct(*others).alias("body"), *S.LOAD_ORDER)
    agg = lines.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.struct(*S.LOAD_ORDER)).alias("first"),
        F.min("body").alias("lo"), F.max("body").alias("hi"))
    return agg.where(F.col("lines") > 1).select(
        "transaction_id", "lines", F.col("first.src_file").alias("first_src_file"),
        F.col("first.src_row").alias("first_src_row"),
        (F.col("lo") == F.col("hi")).alias("identical"))


def orphan_transactions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer id used by stored transactions but not stored as a customer:
    the number of transactions and their first and last date."""
    orphans = transactions.join(customers.select("customer_id"), "customer_id", "left_anti")
    return orphans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"))


def staging_key_violations(sheet: DataFrame, demographic: DataFrame) -> DataFrame:
    """Typed ids that break a unique non-NULL key before deduplication, for the
    transaction and product ids of the transaction sheet and the customer id of
    the customer sheet; text that is not an integer counts as a NULL key."""
    checks = [("sheet_transactions", "transaction_id", sheet),
              ("sheet_transactions", "product_id", sheet),
              ("customer_demographic", "customer_id", demographic)]
    parts = [key_violations(df.select(c), integer_text(c))
             .select(F.lit(t).alias("table_name"), F.lit(c).alias("key_column"),
                     "key_value", "row_count")
             for t, c, df in checks]
    return reduce(lambda a, b: a.unionByName(b), parts)


def stage_cast_audit(sheet: DataFrame, demographic: DataFrame) -> DataFrame:
    """Per staging column: rows checked, blank rows and non-blank rows whose
    typing rule fails. One aggregation pass per sheet."""
    rules = {
        "sheet_transactions": (sheet, [
            ("transaction_date", safe_date), ("online_order", safe_boolean),
            ("list_price", safe_real), ("standard_cost", safe_real),
            ("transaction_id", integer_text), ("product_id", integer_text),
            ("customer_id", integer_text)]),
        "customer_demographic": (demographic, [
            ("dob", safe_date), ("past_3_years_bike_related_purchases", integer_text)]),
    }
    parts = []
    for table, (df, checks) in rules.items():
        rows = landed_once(df.select("src_file", "src_row", *[c for c, _ in checks]))
        aggs = [F.count(F.lit(1)).alias("rows")]
        for col, rule in checks:
            aggs += [F.count_if(F.col(col) == "").alias(f"b_{col}"),
                     F.count_if((F.col(col) != "") & rule(col).isNull()).alias(f"f_{col}")]
        wide = rows.agg(*aggs)
        long = wide.select(F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.col(f"b_{col}").alias("blank"),
                     F.col(f"f_{col}").alias("failed")) for col, _ in checks])).alias("kv"), "rows")
        parts.append(long.select(F.lit(table).alias("table_name"), "kv.column_name", "rows",
                                 "kv.blank", "kv.failed"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def quarantine_reason(sheet: DataFrame) -> DataFrame:
    """Each landed line with the first reason it cannot be typed cleanly (NULL
    when it can): bad_id, bad_date, blank_date, bad_flag, blank_flag, bad_price."""
    bad_id = reduce(lambda a, b: a | b, [integer_text(c).isNull()
                                         for c in ("transaction_id", "product_id", "customer_id")])

    def bad_price(c):
        return (F.col(c) != "") & (F.col(c) != "nan") & safe_real(c).isNull()

    reason = (F.when(bad_id, "bad_id")
              .when((F.col("transaction_date") != "") & safe_date("transaction_date").isNull(),
                    "bad_date")
              .when(F.col("transaction_date") == "", "blank_date")
              .when((F.col("online_order") != "") & safe_boolean("online_order").isNull(),
                    "bad_flag")
              .when(F.col("online_order") == "", "blank_flag")
              .when(bad_price("list_price") | bad_price("standard_cost"), "bad_price"))
    return sheet.withColumn("reason", reason)


def customer_channel_mix(features: DataFrame) -> DataFrame:
    """Per wealth segment and industry: feature rows, online orders among them and
    the online share; the descriptive view behind the order-channel model."""
    return features.groupBy("wealth_segment", "job_industry_category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("online_order").cast("long").alias("online_orders"),
        (F.sum("online_order") / F.count(F.lit(1))).alias("online_share"))


def product_price_history(batches: DataFrame) -> DataFrame:
    """Per product and delivery: the typed list price and standard cost the
    upsert applied, and the change in list price since the product's previous
    delivery (NULL for its first). Runs over the per-delivery batches, at most
    one row per product and delivery."""
    w = Window.partitionBy("product_id").orderBy("extracted_at")
    return batches.select(
        "product_id", "extracted_at", "list_price", "standard_cost",
        (F.col("list_price") - F.lag("list_price").over(w)).alias("list_price_change"))
