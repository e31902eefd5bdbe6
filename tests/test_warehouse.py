import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokeline.plans import warehouse as W
from spokeline.session import new_workspace
from spokeline.sources.landed import read_landed
from spokeline.sources.tables import TableStore


@pytest.fixture(scope="module")
def sheets(spark, sf01):
    return (read_landed(spark, sf01, "sheet_transactions"),
            read_landed(spark, sf01, "customer_demographic"),
            read_landed(spark, sf01, "customer_address"))


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_delivery_by_delivery_equals_one_pass(spark, sheets):
    sheet, dem, addr = sheets
    store = TableStore(spark, new_workspace(spark, "test-load"))
    deliveries = sorted(r[0] for r in sheet.select("extracted_at").distinct().collect())
    for _ in deliveries:
        W.load_products(store, sheet, max_deliveries=1)
        W.load_transactions(store, sheet, max_deliveries=1)
        W.load_customers(store, dem, addr, max_deliveries=1)
    assert _same(store.read(W.PRODUCTS), W.stored_products(sheet))
    assert _same(store.read(W.TRANSACTIONS), W.stored_transactions(sheet))
    assert _same(store.read(W.CUSTOMERS), W.stored_customers(dem, addr))
    before = store.read(W.TRANSACTIONS).count()
    assert W.load_transactions(store, sheet) == []
    assert store.read(W.TRANSACTIONS).count() == before


def test_keys_unique_and_stamps(spark, sheets):
    sheet, dem, addr = sheets
    txn = W.stored_transactions(sheet)
    assert txn.count() == txn.select("transaction_id").distinct().count()
    assert txn.where(F.col("create_dt") != F.col("update_dt")).count() == 0
    prods = W.stored_products(sheet)
    assert prods.where(F.col("create_dt") > F.col("update_dt")).count() == 0
    cust = W.stored_customers(dem, addr)
    assert cust.count() == cust.select("customer_id").distinct().count()


def test_bad_id_fails_and_keeps_state(spark, sheets):
    sheet, _, _ = sheets
    store = TableStore(spark, new_workspace(spark, "test-bad"))
    first = sorted(r[0] for r in sheet.select("extracted_at").distinct().collect())[0]
    W.load_transactions(store, sheet.where(F.col("extracted_at") == F.lit(first)))
    before = store.read(W.TRANSACTIONS).count()
    # a made-up later delivery with one non-integer transaction id
    later = first + dt.timedelta(days=400)
    bad = (sheet.where(F.col("extracted_at") == F.lit(first)).limit(5)
           .withColumn("extracted_at", F.lit(later).cast("timestamp_ntz"))
           .withColumn("transaction_id", F.when(F.col("src_row") % 2 == 0, F.lit("12.0"))
                       .otherwise(F.col("transaction_id"))))
    with pytest.raises(Exception, match="not an integer"):
        W.load_transactions(store, bad)
    assert store.read(W.TRANSACTIONS).count() == before
    assert later not in W.committed_deliveries(store, W.TRANSACTIONS)


def test_torn_write_is_invisible(spark, sheets, tmp_path):
    sheet, _, _ = sheets
    store = TableStore(spark, str(tmp_path / "wh"))
    W.load_transactions(store, sheet, max_deliveries=1)
    n = store.read(W.TRANSACTIONS).count()
    torn = tmp_path / "wh" / W.TRANSACTIONS / "c00000099-append"
    torn.mkdir()
    spark.createDataFrame([(-1,)], "transaction_id long").toPandas().to_parquet(
        torn / "part-0.parquet")
    assert store.read(W.TRANSACTIONS).count() == n
    W.load_transactions(store, sheet)
    assert _same(store.read(W.TRANSACTIONS), W.stored_transactions(sheet))


def test_warehouse_run_fails_before_writing_any_table(spark, sheets):
    sheet, dem, addr = sheets
    store = TableStore(spark, new_workspace(spark, "test-run-bad"))
    W.load_warehouse(store, sheet, dem, addr)
    sizes = {t: store.read(t).count() for t in (W.PRODUCTS, W.CUSTOMERS, W.TRANSACTIONS)}
    first = sorted(r[0] for r in sheet.select("extracted_at").distinct().collect())[0]
    # a made-up later delivery whose product id is not an integer
    later = first + dt.timedelta(days=400)
    bad = (sheet.where(F.col("extracted_at") == F.lit(first)).limit(3)
           .withColumn("extracted_at", F.lit(later).cast("timestamp_ntz"))
           .withColumn("product_id", F.lit("x1")))
    with pytest.raises(ValueError, match="non-integer id"):
        W.load_warehouse(store, sheet.unionByName(bad), dem, addr)
    assert {t: store.read(t).count() for t in sizes} == sizes


def test_deliveries_are_looked_up_once_in_a_load(spark, sheets, monkeypatch):
    """The lines may come from a costly plan, which each look-up runs again."""
    looked, times = [], W.delivery_times
    monkeypatch.setattr(W, "delivery_times", lambda rows: looked.append(rows) or times(rows))
    loaded = W.load_transactions(TableStore(spark, new_workspace(spark, "test-lookups")), sheets[0])
    assert len(loaded) == 2 and len(looked) == 1


def test_customers_are_read_for_their_deliveries_and_for_the_load(spark, sheets):
    _, people, addresses = sheets
    read, few = spark.sparkContext.accumulator(0), people.limit(20).collect()

    def counted(row):
        read.add(1)
        return row

    rows = spark.createDataFrame(spark.sparkContext.parallelize(few, 2).map(counted), people.schema)
    store = TableStore(spark, new_workspace(spark, "test-load"))
    assert W.load_customers(store, rows, addresses) == sorted({r.extracted_at for r in few})
    assert _same(store.read(W.CUSTOMERS), W.stored_customers(spark.createDataFrame(few, people.schema), addresses))
    assert read.value == 2 * len(few)
