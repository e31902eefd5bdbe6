"""Taking a faulty delivery back out of the loaded warehouse.

The stored stamps say what a delivery decided: a sale or customer it sent first carries
its time as ``create_dt``, and a product carries the times of its first and its last
delivery. Only the keys with the withdrawn time are computed anew, from the lines that
the other deliveries sent for them; all other stored rows stay as they are.

Withdrawn deliveries are listed in ``withdrawn_deliveries``, so a later withdrawal doesn't
bring them back. Their loads stay recorded, so later loads skip them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.casts import strict_integer
from spokeline.functions.util import zoneless
from spokeline.operators.relational import union_all
from spokeline.plans import warehouse as W
from spokeline.sources.tables import TableStore

WITHDRAWN = "withdrawn_deliveries"
KEYS = {W.PRODUCTS: "product_id", W.CUSTOMERS: "customer_id", W.TRANSACTIONS: "transaction_id"}


def _lines_of(sheet: DataFrame, keys: DataFrame) -> DataFrame:
    """The sheet rows whose typed id is among ``keys``."""
    (key,) = keys.columns
    return sheet.join(keys.withColumnRenamed(key, "_key"), strict_integer(sheet[key], key) == F.col("_key"), "left_semi")


def _withdraw(store: TableStore, table: str, delivery: dt.datetime, others) -> DataFrame:
    """Replace the rows of ``table`` that ``delivery`` decided by what ``others``, given their
    keys, says of them. Returns their keys, ``change`` and new ``update_dt``."""
    key, stored, at = KEYS[table], store.read(table), zoneless(delivery)
    decided = F.col("create_dt") == at
    if table == W.PRODUCTS:
        decided |= F.col("update_dt") == at
    touched = stored.where(decided).select(key)
    changes = f"{table}__withdrawal"
    # Kept, as the table it is read from changes below.
    store.replace(changes, touched.join(others(touched), key, "left").select(*stored.columns))
    corrected = store.read(changes)
    if not corrected.isEmpty():
        store.replace(table, stored.where(~decided).unionByName(corrected.where(F.col("create_dt").isNotNull())))
    gone = F.col("create_dt").isNull()
    return corrected.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("id"),
                            F.when(gone, "removed").otherwise("replaced").alias("change"), "update_dt")


def withdraw_delivery(store: TableStore, sheet: DataFrame, demographic: DataFrame, addresses: DataFrame,
                      delivery: dt.datetime) -> DataFrame:
    """Leave the warehouse as if ``delivery`` had never been loaded, stamps included.

    The sheets hold the landed rows of all deliveries. Returns one row for each stored row that
    changed: ``table_name``, ``id``, ``change`` (removed, or replaced by what another delivery says)
    and its new ``update_dt``. Withdrawing a delivery again, or one never loaded, changes nothing,
    and a withdrawal that was interrupted goes on where it stopped.
    """
    spark = store.spark
    withdrawn = spark.createDataFrame([(delivery,)], "extracted_at timestamp_ntz")
    store.ensure(WITHDRAWN, withdrawn.schema)
    gone = {r[0] for r in store.read(WITHDRAWN).collect()}
    if delivery not in gone:
        store.append(WITHDRAWN, withdrawn)
    staying = ~F.col("extracted_at").isin([zoneless(d) for d in gone | {delivery}])
    # Lines before it can't hold a sale or customer that it sent first.
    later = staying & (F.col("extracted_at") > zoneless(delivery))
    others = {
        W.PRODUCTS: lambda keys: W.stored_products(_lines_of(sheet.where(staying), keys)),
        W.CUSTOMERS: lambda keys: W.stored_customers(_lines_of(demographic.where(later), keys), addresses.where(later)),
        W.TRANSACTIONS: lambda keys: W.stored_transactions(_lines_of(sheet.where(later), keys))}
    return union_all([_withdraw(store, table, delivery, said) for table, said in others.items()])
