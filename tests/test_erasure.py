"""Erased customers leave every table and stay out of later loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokeline import schemas as S
from spokeline.operators.relational import conform
from spokeline.plans import warehouse as W
from spokeline.plans.erasure import BY_TRANSACTION, erase_customers
from spokeline.session import new_workspace
from spokeline.sources.tables import TableStore

FIRST, SECOND = dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 2, 1, 6)


def landed(spark, columns, rows):
    """Sheet rows, made up for the test: given columns filled, all others blank."""
    known = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in rows[0] if c != "extracted_at") + ", extracted_at timestamp_ntz")
    blank = {c: F.lit("") for c in columns if c not in known.columns}
    return known.withColumns(blank | {"src_file": F.lit("a.xlsx"), "src_row": F.monotonically_increasing_id()})


@pytest.fixture()
def sheets(spark):
    people = [("1", FIRST), ("2", FIRST), ("3", FIRST), ("2", SECOND), ("4", SECOND), ("5", SECOND)]
    customers = landed(spark, S.CUSTOMER_SHEET_COLUMNS, [{"customer_id": i, "extracted_at": at} for i, at in people])
    addresses = landed(spark, S.ADDRESS_SHEET_COLUMNS, [
        {"customer_id": i, "extracted_at": at} for i, at in [("002", FIRST), ("2", FIRST), ("3", FIRST), ("none", FIRST)]])
    sales = landed(spark, S.TRANSACTION_SHEET_COLUMNS, [
        {"transaction_id": str(t), "product_id": "7", "customer_id": c, "extracted_at": FIRST}
        for t, c in ((10, "2"), (11, "3"), (12, "2"), (13, "9"))])
    return sales, customers, addresses


def test_erase(spark, sheets):
    sales, customers, addresses = sheets
    store = TableStore(spark, new_workspace(spark, "erasure-test"))
    of_first = F.col("extracted_at") == F.lit(str(FIRST)).cast("timestamp_ntz")
    store.replace("stg_customers_address", conform(addresses.drop("extracted_at"), S.STG_ADDRESSES))
    W.load_transactions(store, sales)
    W.load_customers(store, customers.where(of_first), addresses)
    for table in ("ml_data", "ml_data_predicted"):
        store.replace(table, spark.createDataFrame([(10, 1), (11, 0), (12, 1)], "transaction_id long, online_order int"))
    sold = sorted(map(tuple, store.read(W.TRANSACTIONS).collect()))

    listed = spark.createDataFrame([(2,), (2,), (5,), (None,), (99,)], "customer_id long")
    removed = {tuple(r) for r in erase_customers(store, listed).collect()}
    assert removed == {("stg_customers_address", 2, 2), ("dwh_customers", 2, 1), ("ml_data", 2, 2), ("ml_data_predicted", 2, 2)}
    ids = lambda table, column: sorted(str(r[0]) for r in store.read(table).select(column).collect())
    assert ids("stg_customers_address", "customer_id") == ["3", "none"]
    assert ids(W.CUSTOMERS, "customer_id") == ["1", "3"]
    assert ids("ml_data", "transaction_id") == ids("ml_data_predicted", "transaction_id") == ["11"]
    assert sorted(map(tuple, store.read(W.TRANSACTIONS).collect())) == sold
    assert store.superseded("ml_data") and not set(store.superseded("ml_data")) & {c[2] for c in store.commits("ml_data")}

    commits = {t: store.commits(t) for t in (W.CUSTOMERS, "ml_data", "stg_customers_address")}
    assert erase_customers(store, listed).isEmpty()
    assert commits == {t: store.commits(t) for t in commits}
    W.load_customers(store, customers, addresses)
    assert ids(W.CUSTOMERS, "customer_id") == ["1", "3", "4"]


def test_erased_sales_are_found_once(spark, sheets, monkeypatch):
    """All model tables use the kept ids of the erased sales, which are dropped in the end."""
    sales, customers, addresses = sheets
    store = TableStore(spark, new_workspace(spark, "erasure-test"))
    W.load_transactions(store, sales)
    for table in BY_TRANSACTION:
        store.replace(table, spark.createDataFrame([(10, 1), (11, 0), (None, 1)], "transaction_id long, online_order int"))
    plans, replace, kept = {}, store.replace, len(spark.sparkContext._jsc.getPersistentRDDs())

    def spy(name, df, *more):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return replace(name, df, *more)

    monkeypatch.setattr(store, "replace", spy)
    assert erase_customers(store, spark.createDataFrame([(2,)], "customer_id long")).count() == len(BY_TRANSACTION)
    assert all("InMemoryRelation" in plans[table] for table in BY_TRANSACTION)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == kept
    for table in BY_TRANSACTION:  # a row without an id belongs to nobody
        assert {r.transaction_id for r in store.read(table).collect()} == {11, None}


def test_nothing_stored(spark):
    store = TableStore(spark, new_workspace(spark, "erasure-test"))
    W.ensure_tables(store)
    assert erase_customers(store, spark.createDataFrame([], "customer_id long")).isEmpty()
