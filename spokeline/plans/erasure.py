"""Erasing customers' personal data for good.

Erased ids are kept in ``erased_customers``, and later stagings and customer loads leave these
customers out (:func:`spokeline.plans.warehouse.without_erased`). Sales stay as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.casts import integer_text
from spokeline.operators.relational import union_all
from spokeline.plans import warehouse as W
from spokeline.sources.tables import TableStore

REPORT = "customer_erasure_report"
# Tables with a customer's id, as text or typed, and those with one row per transaction.
BY_CUSTOMER = ("stg_customers", "stg_customers_address", W.CUSTOMERS)
BY_TRANSACTION = ("ml_data", "ml_data_transformed", "ml_data_predicted")


def erase_customers(store: TableStore, customers: DataFrame) -> DataFrame:
    """Remove all rows of the customers whose ``customer_id`` is listed, and keep them out of later loads.

    Covers the tables of ``BY_CUSTOMER`` and ``BY_TRANSACTION`` that exist. Ids compare as integers; a
    row of the model tables belongs to its transaction's customer. Null ids and ids that are not
    stored erase nothing. Returns ``table_name``, ``customer_id`` and ``removed_rows`` for each customer
    and table that lost rows. A second run removes nothing, and one that was interrupted goes on.

    Files of earlier commits still hold the rows. :meth:`TableStore.superseded` lists them for their
    owner to delete, as well as the delivered workbooks and the cells read from them.
    """
    listed = customers.select(F.col("customer_id").cast("long").alias("customer_id")).where("customer_id IS NOT NULL").distinct()
    store.ensure(W.ERASED, W.ERASED_SCHEMA)
    # Written first, so that a load that follows a broken run leaves them out, too.
    store.append(W.ERASED, listed.join(store.read(W.ERASED), "customer_id", "left_anti"))
    erased = store.read(W.ERASED).distinct()
    of_customer = erased.select(F.col("customer_id").alias("_key"), "customer_id")
    of_transaction = (store.read(W.TRANSACTIONS).join(erased, "customer_id", "left_semi")
                      .select(F.col("transaction_id").alias("_key"), "customer_id"))
    owners = {t: (integer_text(F.col("customer_id").cast("string")), of_customer) for t in BY_CUSTOMER}
    owners |= {t: (F.col("transaction_id"), of_transaction) for t in BY_TRANSACTION}
    owners = {t: found for t, found in owners.items() if store.exists(t)}
    if not owners:
        return store.spark.createDataFrame([], "table_name string, customer_id long, removed_rows long")
    of_transaction.persist()
    try:
        if not owners.keys().isdisjoint(BY_TRANSACTION):
            # Found once for all tables. With their size known, tables needn't be shuffled to drop a few rows.
            of_transaction.count()
        return _remove(store, owners)
    finally:
        of_transaction.unpersist()


def _remove(store: TableStore, owners: dict[str, tuple[Column, DataFrame]]) -> DataFrame:
    """Remove the rows that belong to erased customers from each table and return the report. ``owners``
    has each table's key, and the keys to remove with their customers."""
    store.replace(REPORT, union_all([
        store.read(table).select(key.alias("_key")).join(known, "_key").groupBy("customer_id")
        .agg(F.count("*").alias("removed_rows")).select(F.lit(table).alias("table_name"), "customer_id", "removed_rows")
        for table, (key, known) in owners.items()]))
    report = store.read(REPORT)
    for (table,) in report.select("table_name").distinct().collect():
        key, known = owners[table]
        rows = store.read(table)
        store.replace(table, rows.withColumn("_key", key).join(known, "_key", "left_anti").select(*rows.columns))
    return report
