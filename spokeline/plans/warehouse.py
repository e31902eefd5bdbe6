"""The warehouse load: landed sheets to typed, keyed, audit-stamped tables.

Deliveries (all rows of one ``extracted_at``) are loaded in time order; inside
a delivery rows are ordered by ``src_file`` then ``src_row``.

* ``dwh_transactions`` (fact) and ``dwh_customers`` (type 0 dimension) insert
  a key only if it is not stored yet, so across deliveries the first line per
  key in load order wins.
* ``dwh_products`` (type 1 dimension) upserts each delivery's first line per
  product, so the latest delivery containing a product decides its attributes.

Replaying deliveries one by one would be one Spark job per delivery. Because
both merge rules are associative, any run of pending deliveries reduces in one
pass: first line per key over the run for inserts; per product, the latest
delivery's first line, the first delivery's time as ``create_dt`` and the last
one's as ``update_dt`` for the upsert. The reduction uses aggregations with a
map-side partial step (no window over a hot key), then one merge with the
stored table. The ``stored_*`` functions give the same result as a lazy plan
for a load into an empty warehouse.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeline import schemas as S
from spokeline.functions.casts import (integer_text, safe_boolean, safe_date, safe_real,
                                       strict_integer)
from spokeline.functions.util import zoneless
from spokeline.operators.keyed import new_rows, upsert
from spokeline.operators.relational import first_per_key
from spokeline.sources.tables import TableStore

TRANSACTIONS, CUSTOMERS, PRODUCTS = "dwh_transactions", "dwh_customers", "dwh_products"
# Largest set of batch keys broadcast to filter a stored table without shuffling it.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


# Ids of customers whose data was erased; see :mod:`spokeline.plans.erasure`.
ERASED = "erased_customers"
ERASED_SCHEMA = StructType().add("customer_id", "long")


def without_erased(store: TableStore, rows: DataFrame) -> DataFrame:
    """``rows`` less those of erased customers. ``customer_id`` may be text."""
    if not store.exists(ERASED):
        return rows
    erased = store.read(ERASED).select(F.col("customer_id").alias("_erased"))
    return rows.join(erased, integer_text(rows.customer_id.cast("string")) == F.col("_erased"), "left_anti")


# --- typing of landed rows -------------------------------------------------

def typed_transaction_lines(sheet: DataFrame) -> DataFrame:
    """Transaction sheet lines with typed ids, date and online flag.

    A non-integer id in any of the three id columns fails the job.
    """
    return sheet.select(
        strict_integer("transaction_id", "transaction_id").alias("transaction_id"),
        strict_integer("product_id", "product_id").alias("product_id"),
        strict_integer("customer_id", "customer_id").alias("customer_id"),
        safe_date("transaction_date").alias("transaction_date"),
        safe_boolean("online_order").alias("online_order"),
        "order_status", *S.LOAD_ORDER)


def typed_product_lines(sheet: DataFrame) -> DataFrame:
    """Product columns of transaction lines with typed id and prices."""
    attrs = [safe_real(c).alias(c) if c in ("list_price", "standard_cost") else F.col(c)
             for c in S.PRODUCT_ATTRIBUTES]
    return sheet.select(strict_integer("product_id", "product_id").alias("product_id"),
                        *attrs, *S.LOAD_ORDER)


def joined_customer_rows(demographic: DataFrame, addresses: DataFrame) -> DataFrame:
    """Customer rows joined to their same-delivery address rows on exact id text.

    No address gives one row with NULL address fields; several give several
    rows. Ids are typed afterwards (a non-integer id fails the job); ``dob`` is
    typed with the safe date rule; ``default`` is dropped.
    """
    a = addresses.select(
        F.col("customer_id").alias("_a_customer_id"), F.col("extracted_at").alias("_a_extracted_at"),
        "address", "postcode", "state", "country", "property_valuation",
        F.col("src_file").alias("addr_src_file"), F.col("src_row").alias("addr_src_row"))
    c = demographic.select(*[x for x in S.CUSTOMER_SHEET_COLUMNS if x != "default"], *S.LOAD_ORDER)
    joined = c.join(a, (c.customer_id == a._a_customer_id) & (c.extracted_at == a._a_extracted_at),
                    "left")
    return joined.select(
        strict_integer("customer_id", "customer_id").alias("customer_id"),
        "first_name", "last_name", "gender", "past_3_years_bike_related_purchases",
        safe_date("dob").alias("dob"), "job_title", "job_industry_category", "wealth_segment",
        "deceased_indicator", "owns_car", "tenure", "address", "postcode", "state", "country",
        "property_valuation", *S.LOAD_ORDER, "addr_src_file", "addr_src_row")


# --- per-run reductions ----------------------------------------------------

_TXN_VALUES = ["product_id", "customer_id", "transaction_date", "online_order", "order_status"]
_CUSTOMER_VALUES = [f.name for f in S.DWH_CUSTOMERS.fields
                    if f.name not in ("customer_id", "create_dt", "update_dt")]
_CUSTOMER_ORDER = S.LOAD_ORDER + ["addr_src_file", "addr_src_row"]


def transaction_batch(sheet: DataFrame) -> DataFrame:
    """First line per transaction id over the given deliveries, stamped with its
    delivery time; the rows a load of these deliveries inserts into an empty table."""
    first = first_per_key(typed_transaction_lines(sheet), ["transaction_id"], S.LOAD_ORDER,
                          _TXN_VALUES + S.LOAD_ORDER)
    return first.select("transaction_id", *_TXN_VALUES,
                        F.col("extracted_at").alias("create_dt"),
                        F.col("extracted_at").alias("update_dt"))


def customer_batch(demographic: DataFrame, addresses: DataFrame) -> DataFrame:
    """First joined row per customer id over the given deliveries, stamped."""
    first = first_per_key(joined_customer_rows(demographic, addresses), ["customer_id"],
                          _CUSTOMER_ORDER, _CUSTOMER_VALUES + _CUSTOMER_ORDER)
    return first.select("customer_id", *_CUSTOMER_VALUES,
                        F.col("extracted_at").alias("create_dt"),
                        F.col("extracted_at").alias("update_dt"))


def product_delivery_batches(sheet: DataFrame) -> DataFrame:
    """Each delivery's upsert batch: its first line per product id (by src_file,
    src_row), one row per (product_id, extracted_at)."""
    return first_per_key(typed_product_lines(sheet), ["product_id", "extracted_at"],
                         ["src_file", "src_row"], S.PRODUCT_ATTRIBUTES + ["src_file", "src_row"])


def product_merge(batches: DataFrame) -> DataFrame:
    """Fold per-delivery product batches as successive upserts would.

    One row per product: attributes of the latest delivery containing it,
    ``create_dt`` = its first delivery, ``update_dt`` = its last delivery and
    ``times_loaded`` = number of deliveries containing it.
    """
    latest = F.max(F.struct(F.col("extracted_at"),
                            *[F.col(a) for a in S.PRODUCT_ATTRIBUTES])).alias("_last")
    agg = batches.groupBy("product_id").agg(
        latest, F.min("extracted_at").alias("create_dt"), F.max("extracted_at").alias("update_dt"),
        F.count(F.lit(1)).alias("times_loaded"))
    return agg.select("product_id", *[F.col(f"_last.{a}").alias(a) for a in S.PRODUCT_ATTRIBUTES],
                      "create_dt", "update_dt", "times_loaded")


# --- whole-history state as lazy plans --------------------------------------

def stored_transactions(sheet: DataFrame) -> DataFrame:
    """``dwh_transactions`` after loading every delivery into an empty table."""
    return transaction_batch(sheet)


def stored_customers(demographic: DataFrame, addresses: DataFrame) -> DataFrame:
    """``dwh_customers`` after loading every delivery into an empty table."""
    return customer_batch(demographic, addresses)


def stored_products(sheet: DataFrame) -> DataFrame:
    """``dwh_products`` after loading every delivery into an empty table."""
    return product_merge(product_delivery_batches(sheet)).drop("times_loaded")


# --- incremental loads against a table store ---------------------------------

def _log_name(table: str) -> str:
    return f"{table}__deliveries"


def committed_deliveries(store: TableStore, table: str) -> list[dt.datetime]:
    """Deliveries whose load into ``table`` has committed."""
    log = store.read(_log_name(table), S.DELIVERY_LOG)
    return sorted(r[0] for r in log.select("extracted_at").distinct().collect())


def delivery_times(sheet: DataFrame) -> list[dt.datetime]:
    """Distinct delivery times of landed rows (one per delivery reaches the driver)."""
    return sorted(r[0] for r in sheet.select("extracted_at").distinct().collect())


def pending_deliveries(store: TableStore, table: str, sheet: DataFrame,
                       seen: list[dt.datetime] | None = None) -> list[dt.datetime]:
    """Deliveries in ``sheet`` (or ``seen``) not yet committed to ``table``, in time order."""
    done = set(committed_deliveries(store, table))
    if seen is None:
        seen = delivery_times(sheet)
    pending = sorted(d for d in seen if d not in done)
    if done and pending and pending[0] < max(done):
        raise ValueError(f"delivery {pending[0]} is older than the last one loaded into {table}")
    return pending


def _record(store: TableStore, table: str, deliveries: list[dt.datetime]) -> None:
    now = dt.datetime.now().replace(microsecond=0)
    rows = [(d, now) for d in deliveries]
    store.add_few(_log_name(table), store.few(rows, S.DELIVERY_LOG))


def ensure_tables(store: TableStore, tables: tuple[str, ...] = (TRANSACTIONS, CUSTOMERS, PRODUCTS)
                  ) -> None:
    """Create the typed warehouse tables and their delivery logs if absent."""
    schemas = {TRANSACTIONS: S.DWH_TRANSACTIONS, CUSTOMERS: S.DWH_CUSTOMERS,
               PRODUCTS: S.DWH_PRODUCTS}
    for t in tables:
        store.ensure(t, schemas[t])
        store.ensure(_log_name(t), S.DELIVERY_LOG)


def of_deliveries(rows: DataFrame, deliveries: list[dt.datetime], column: str = "extracted_at") -> DataFrame:
    """The rows of the given deliveries."""
    return rows.where(F.col(column).isin([zoneless(d) for d in deliveries]))


def _select(sheet: DataFrame, deliveries: list[dt.datetime]) -> DataFrame:
    """The rows of pending deliveries, all of which must have some: a delivery
    without rows would be recorded as loaded for nothing."""
    chosen = of_deliveries(sheet, deliveries)
    missing = sorted(set(deliveries) - set(delivery_times(chosen)))
    if missing:
        raise ValueError(f"no landed rows for pending deliveries {[str(d) for d in missing]}")
    return chosen


def _insert_new(store: TableStore, table: str, batch: DataFrame, key: str) -> None:
    """Append the rows of ``batch`` whose key is not stored yet; a first load takes all."""
    target = store.read(table, batch.schema)
    if target.isEmpty():
        store.append(table, batch)
        return
    batch = batch.persist()
    try:
        store.append(table, new_rows(target, batch, [key], broadcast_limit_bytes=BROADCAST_LIMIT_BYTES))
    finally:
        batch.unpersist()


def load_transactions(store: TableStore, sheet: DataFrame, max_deliveries: int | None = None,
                      deliveries: list[dt.datetime] | None = None) -> list[dt.datetime]:
    """Insert the new sale lines of every pending delivery into ``dwh_transactions``.

    Returns the deliveries loaded. A non-integer id fails the job before
    anything is committed; a rerun after a stop loads only what is missing.
    ``deliveries`` may pass the pending deliveries when already known.
    """
    ensure_tables(store, (TRANSACTIONS,))
    select = _select
    if deliveries is None:  # found in the sheet, so all have rows
        deliveries, select = pending_deliveries(store, TRANSACTIONS, sheet), of_deliveries
    deliveries = deliveries[:max_deliveries]
    if deliveries:
        _insert_new(store, TRANSACTIONS, transaction_batch(select(sheet, deliveries)), "transaction_id")
        _record(store, TRANSACTIONS, deliveries)
    return deliveries


def load_customers(store: TableStore, demographic: DataFrame, addresses: DataFrame,
                   max_deliveries: int | None = None,
                   deliveries: list[dt.datetime] | None = None) -> list[dt.datetime]:
    """Add the new customers of every pending delivery, with their address; erased ones stay out."""
    ensure_tables(store, (CUSTOMERS,))
    select = _select
    if deliveries is None:  # found in the sheet, so all have rows
        deliveries, select = pending_deliveries(store, CUSTOMERS, demographic), of_deliveries
    deliveries = deliveries[:max_deliveries]
    if deliveries:
        batch = customer_batch(select(demographic, deliveries), of_deliveries(addresses, deliveries))
        _insert_new(store, CUSTOMERS, without_erased(store, batch), "customer_id")
        _record(store, CUSTOMERS, deliveries)
    return deliveries


def load_products(store: TableStore, sheet: DataFrame, max_deliveries: int | None = None,
                  deliveries: list[dt.datetime] | None = None) -> list[dt.datetime]:
    """Upsert the products of every pending delivery into ``dwh_products``."""
    ensure_tables(store, (PRODUCTS,))
    if deliveries is None:
        deliveries = pending_deliveries(store, PRODUCTS, sheet)
    deliveries = deliveries[:max_deliveries]
    if deliveries:
        merged = product_merge(product_delivery_batches(_select(sheet, deliveries)))
        target = store.read(PRODUCTS)
        state = upsert(target, merged.drop("times_loaded"), ["product_id"],
                       load_ts=F.col("update_dt"), create_ts=F.col("create_dt"),
                       attributes=S.PRODUCT_ATTRIBUTES)
        store.replace(PRODUCTS, state.select(*S.DWH_PRODUCTS.fieldNames()))
        _record(store, PRODUCTS, deliveries)
    return deliveries


def bad_id_count(sheet: DataFrame, columns: list[str]) -> int:
    """Number of rows with a non-integer id in any of ``columns`` (reads only those)."""
    bad = None
    for c in columns:
        cond = integer_text(c).isNull()
        bad = cond if bad is None else (bad | cond)
    return sheet.where(bad).count()


def load_warehouse(store: TableStore, sheet: DataFrame, demographic: DataFrame,
                   addresses: DataFrame) -> dict[str, list[dt.datetime]]:
    """Load products, customers and transactions for all pending deliveries.

    The ids of every pending delivery are checked first, so a bad id fails the
    run before any table is written and every table keeps its previous state.
    The three loads do not depend on each other and run as concurrent Spark jobs.
    """
    ensure_tables(store)
    sheet_times = delivery_times(sheet)
    pending = {PRODUCTS: pending_deliveries(store, PRODUCTS, sheet, sheet_times),
               TRANSACTIONS: pending_deliveries(store, TRANSACTIONS, sheet, sheet_times),
               CUSTOMERS: pending_deliveries(store, CUSTOMERS, demographic)}
    sheet_pending = sorted(set(pending[PRODUCTS]) | set(pending[TRANSACTIONS]))
    bad = (bad_id_count(of_deliveries(sheet, sheet_pending),
                        ["transaction_id", "product_id", "customer_id"]) if sheet_pending else 0)
    bad += (bad_id_count(of_deliveries(demographic, pending[CUSTOMERS]), ["customer_id"])
            if pending[CUSTOMERS] else 0)
    if bad:
        raise ValueError(f"{bad} landed rows carry a non-integer id; nothing was loaded")
    loads = {PRODUCTS: lambda: load_products(store, sheet, deliveries=pending[PRODUCTS]),
             CUSTOMERS: lambda: load_customers(store, demographic, addresses,
                                               deliveries=pending[CUSTOMERS]),
             TRANSACTIONS: lambda: load_transactions(store, sheet,
                                                     deliveries=pending[TRANSACTIONS])}
    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        futures = {name: pool.submit(run) for name, run in loads.items()}
        return {name: f.result() for name, f in futures.items()}
