"""A withdrawn delivery leaves the warehouse that loading all others gives."""

import pytest
from pyspark.sql import functions as F

from spokeline.functions.util import zoneless
from spokeline.plans import warehouse as W
from spokeline.plans.withdrawal import KEYS, withdraw_delivery
from spokeline.session import new_workspace
from spokeline.sources.landed import read_landed
from spokeline.sources.tables import TableStore


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, spark, data_root):
    sheets = [read_landed(spark, f"{data_root}/{request.param}", t)
              for t in ("sheet_transactions", "customer_demographic", "customer_address")]
    store = TableStore(spark, new_workspace(spark, "withdrawal-test"))
    W.load_warehouse(store, *sheets)
    return store, sheets, W.delivery_times(sheets[0])


def test_one_after_another(spark, loaded):
    """The first, a middle and the last delivery, each after the ones before."""
    store, sheets, times = loaded
    gone = []
    for delivery in dict.fromkeys((times[0], times[len(times) // 2], times[-1])):
        before = {t: rows(store.read(t)) for t in KEYS}
        found = rows(withdraw_delivery(store, *sheets, delivery))
        gone.append(zoneless(delivery))
        rest = [s.where(~F.col("extracted_at").isin(gone)) for s in sheets]
        expected = {W.PRODUCTS: W.stored_products(rest[0]), W.CUSTOMERS: W.stored_customers(*rest[1:]),
                    W.TRANSACTIONS: W.stored_transactions(rest[0])}
        differ = set()
        for table, key in KEYS.items():
            after = rows(store.read(table))
            assert after == rows(expected[table].select(*store.read(table).columns)), (delivery, table)
            stamps = {r[0]: r[-1] for r in after}
            differ |= {(table, r[0], "replaced" if r[0] in stamps else "removed", stamps.get(r[0]))
                       for r in before[table] - after}
            assert stamps.keys() <= {r[0] for r in before[table]}
        assert found == differ and differ
        assert withdraw_delivery(store, *sheets, delivery).isEmpty()
        assert all(rows(store.read(t)) == rows(expected[t].select(*store.read(t).columns)) for t in KEYS)


def test_later_loads_skip_it(loaded):
    store, sheets, _ = loaded
    assert W.load_warehouse(store, *sheets) == {t: [] for t in KEYS}
