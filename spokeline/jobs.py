"""Every retail job as a function of ``(spark, data_dir)``.

``data_dir`` holds the landed tables as ``<name>.parquet`` (see
:mod:`spokeline.sources.landed`). Jobs that keep state write into a fresh
workspace below the shared folder (:func:`spokeline.session.new_workspace`)
and return what they stored, read back. Jobs that need a run date use
:data:`AS_OF`, so their results are reproducible.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from spokeline import schemas as S
from spokeline.functions.casts import (safe_boolean, safe_date, safe_integer, safe_real,
                                       strict_integer, stringify)
from spokeline.functions.codes import age_days, boolean_code, prefix_code, value_code
from spokeline.functions.util import zoneless
from spokeline.operators import features as FE
from spokeline.operators import forest as FO
from spokeline.operators.keyed import insert_if_absent, stamp_insert, upsert
from spokeline.operators.relational import (conform, dense_index, first_per_key, landed_once,
                                            rename_columns)
from spokeline.plans import behaviour as B
from spokeline.plans import catalogue as C
from spokeline.plans import features as PF
from spokeline.plans import forecast as FC
from spokeline.plans import monitoring as MO
from spokeline.plans import reports as R
from spokeline.plans import sales as SA
from spokeline.plans import training as T
from spokeline.plans import warehouse as W
from spokeline.plans import withdrawal as WD
from spokeline.session import apply_runtime_conf, new_workspace
from spokeline.sources.landed import read_landed
from spokeline.sources.tables import TableStore

# Run date of the registered jobs (ages are counted up to it).
AS_OF = dt.date(2024, 7, 1)


def _start(spark: SparkSession, label: str) -> TableStore:
    apply_runtime_conf(spark)
    return TableStore(spark, new_workspace(spark, label))


def _sheets(spark: SparkSession, data_dir: str):
    return (read_landed(spark, data_dir, "sheet_transactions"),
            read_landed(spark, data_dir, "customer_demographic"),
            read_landed(spark, data_dir, "customer_address"))


def _stored(spark: SparkSession, data_dir: str):
    sheet, dem, addr = _sheets(spark, data_dir)
    return W.stored_transactions(sheet), W.stored_customers(dem, addr)


def _features(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Feature rows as of :data:`AS_OF`; written to ``ml_data`` when a store is given."""
    txn, cust = _stored(spark, data_dir)
    rows = PF.feature_rows(txn, cust, AS_OF).select(*PF.FEATURE_COLUMNS)
    if store is None:
        return rows
    return PF.full_refresh(store, "ml_data", rows).select(*PF.FEATURE_COLUMNS)


# --- column functions over landed rows ---------------------------------------

def safe_date_job(spark, data_dir):
    sheet = landed_once(read_landed(spark, data_dir, "sheet_transactions")
                        .select("src_file", "src_row", "transaction_date"))
    return sheet.select("src_file", "src_row", "transaction_date",
                        safe_date("transaction_date").alias("transaction_day"))


def safe_integer_job(spark, data_dir):
    dem = landed_once(read_landed(spark, data_dir, "customer_demographic").select(
        "src_file", "src_row", "past_3_years_bike_related_purchases", "tenure"))
    return dem.select("src_file", "src_row",
                      safe_integer("past_3_years_bike_related_purchases").alias("purchases"),
                      safe_integer("tenure").alias("tenure_years"))


def safe_real_job(spark, data_dir):
    sheet = landed_once(read_landed(spark, data_dir, "sheet_transactions").select(
        "src_file", "src_row", "list_price", "standard_cost"))
    return sheet.select("src_file", "src_row", safe_real("list_price").alias("list_price_value"),
                        safe_real("standard_cost").alias("standard_cost_value"))


def safe_boolean_job(spark, data_dir):
    sheet = landed_once(read_landed(spark, data_dir, "sheet_transactions").select(
        "src_file", "src_row", "online_order"))
    return sheet.select("src_file", "src_row", "online_order",
                        safe_boolean("online_order").alias("online"))


def strict_integer_job(spark, data_dir):
    sheet = landed_once(read_landed(spark, data_dir, "sheet_transactions").select(
        "src_file", "src_row", "transaction_id", "product_id", "customer_id"))
    return sheet.select("src_file", "src_row",
                        *[strict_integer(c, c).alias(c)
                          for c in ("transaction_id", "product_id", "customer_id")])


def prefix_code_job(spark, data_dir):
    dem = landed_once(read_landed(spark, data_dir, "customer_demographic").select(
        "src_file", "src_row", "gender"))
    return dem.select("src_file", "src_row", "gender", prefix_code("gender").alias("gender_code"))


def value_code_job(spark, data_dir):
    dem = landed_once(read_landed(spark, data_dir, "customer_demographic").select(
        "src_file", "src_row", "owns_car"))
    return dem.select("src_file", "src_row", "owns_car",
                      value_code("owns_car").alias("owns_car_code"))


def age_days_job(spark, data_dir):
    dem = landed_once(read_landed(spark, data_dir, "customer_demographic").select(
        "src_file", "src_row", "dob"))
    typed = dem.select("src_file", "src_row", safe_date("dob").alias("dob"))
    return typed.withColumn("age_days", age_days("dob", AS_OF))


def boolean_code_job(spark, data_dir):
    txn, _ = _stored(spark, data_dir)
    return txn.select("transaction_id", boolean_code("online_order").alias("online_code"))


def stringify_job(spark, data_dir):
    txn, _ = _stored(spark, data_dir)
    types = dict(txn.dtypes)
    cols = ["transaction_id", "product_id", "customer_id", "transaction_date", "online_order",
            "order_status"]
    return txn.select(*[stringify(c, types[c]).alias(c) for c in cols])


def rename_columns_job(spark, data_dir):
    return rename_columns(read_landed(spark, data_dir, "customer_demographic"),
                          {"default": "default_x"})


# --- reports -----------------------------------------------------------------

def stage_cast_audit_job(spark, data_dir):
    sheet, dem, _ = _sheets(spark, data_dir)
    return R.stage_cast_audit(sheet, dem)


def quarantine_bad_rows_job(spark, data_dir):
    """Quarantined lines go to a side table; only clean lines are loaded."""
    store = _start(spark, "quarantine")
    sheet = read_landed(spark, data_dir, "sheet_transactions")
    flagged = R.quarantine_reason(sheet)
    store.replace("stg_transactions_quarantine", landed_once(
        flagged.where(F.col("reason").isNotNull())).select(
        "src_file", "src_row", "transaction_id", "reason"))
    W.load_transactions(store, flagged.where(F.col("reason").isNull()).drop("reason"))
    return store.read("stg_transactions_quarantine")


def key_violations_job(spark, data_dir):
    sheet, dem, _ = _sheets(spark, data_dir)
    return R.staging_key_violations(sheet, dem)


def delivery_load_summary_job(spark, data_dir):
    return R.delivery_load_summary(read_landed(spark, data_dir, "sheet_transactions"))


def late_lines_report_job(spark, data_dir):
    return R.late_lines_report(read_landed(spark, data_dir, "sheet_transactions"))


def address_fanout_job(spark, data_dir):
    _, dem, addr = _sheets(spark, data_dir)
    return R.address_fanout(dem, addr)


def product_attribute_conflicts_job(spark, data_dir):
    return R.product_attribute_conflicts(read_landed(spark, data_dir, "sheet_transactions"))


def transaction_id_conflicts_job(spark, data_dir):
    return R.transaction_id_conflicts(read_landed(spark, data_dir, "sheet_transactions"))


def orphan_transactions_job(spark, data_dir):
    txn, cust = _stored(spark, data_dir)
    return R.orphan_transactions(txn, cust)


# --- joins and keyed operators -------------------------------------------------

def left_enrich_job(spark, data_dir):
    _, dem, addr = _sheets(spark, data_dir)
    c = landed_once(dem.select("customer_id", *S.LOAD_ORDER)).select("customer_id", "extracted_at",
                                F.col("src_file").alias("cust_src_file"),
                                F.col("src_row").alias("cust_src_row"))
    a = landed_once(addr.select(*S.ADDRESS_SHEET_COLUMNS, *S.LOAD_ORDER)).select(
        F.col("customer_id").alias("_a_id"), F.col("extracted_at").alias("_a_at"),
        F.col("src_file").alias("addr_src_file"), F.col("src_row").alias("addr_src_row"),
        "address", "postcode", "state", "country", "property_valuation")
    joined = c.join(a, (c.customer_id == a._a_id) & (c.extracted_at == a._a_at), "left")
    return joined.select("customer_id", "cust_src_file", "cust_src_row", "addr_src_file",
                         "addr_src_row", "address", "postcode", "state", "country",
                         "property_valuation")


def fact_dimension_join_job(spark, data_dir):
    txn, cust = _stored(spark, data_dir)
    return PF.fact_dimension_join(txn, cust).select(
        "transaction_id", "customer_id", "transaction_date", "online_order", "gender",
        "owns_car", "wealth_segment")


def require_not_null_job(spark, data_dir):
    txn, cust = _stored(spark, data_dir)
    joined = PF.fact_dimension_join(txn, cust).select(
        "transaction_id", "online_order", prefix_code("gender").alias("gender_code"))
    return joined.where(F.col("online_order").isNotNull() & F.col("gender_code").isNotNull())


def distinct_on_job(spark, data_dir):
    sheet = read_landed(spark, data_dir, "sheet_transactions")
    typed = sheet.select(strict_integer("product_id", "product_id").alias("product_id"),
                         *S.PRODUCT_ATTRIBUTES, "src_file", "src_row", "extracted_at")
    return first_per_key(typed, ["product_id"], S.LOAD_ORDER,
                         S.PRODUCT_ATTRIBUTES + ["src_file", "src_row", "extracted_at"])


def _delivery(sheet: DataFrame, at: dt.datetime | None) -> dt.datetime:
    if at is not None:
        return at
    return sheet.agg(F.max("extracted_at")).collect()[0][0]


def upsert_job(spark, data_dir, delivery: dt.datetime | None = None):
    sheet = read_landed(spark, data_dir, "sheet_transactions")
    d = _delivery(sheet, delivery)
    target = W.stored_products(sheet.where(F.col("extracted_at") < zoneless(d)))
    batch = first_per_key(W.typed_product_lines(sheet.where(F.col("extracted_at") == zoneless(d))),
                          ["product_id"], ["src_file", "src_row"], S.PRODUCT_ATTRIBUTES)
    return upsert(target, batch, ["product_id"], load_ts=d,
                  attributes=S.PRODUCT_ATTRIBUTES).select(*S.DWH_PRODUCTS.fieldNames())


def insert_if_absent_job(spark, data_dir, delivery: dt.datetime | None = None):
    dem = read_landed(spark, data_dir, "customer_demographic")
    d = _delivery(dem, delivery)
    cols = ["first_name", "last_name", "gender", "wealth_segment", "owns_car"]
    typed = dem.select(strict_integer("customer_id", "customer_id").alias("customer_id"),
                       *cols, *S.LOAD_ORDER)
    before = first_per_key(typed.where(F.col("extracted_at") < zoneless(d)), ["customer_id"],
                           S.LOAD_ORDER, cols + ["extracted_at"])
    target = before.select("customer_id", *cols, F.col("extracted_at").alias("create_dt"))
    batch = typed.where(F.col("extracted_at") == zoneless(d)).select(
        "customer_id", *cols, "src_file", "src_row")
    added = insert_if_absent(target.withColumn("update_dt", F.col("create_dt")), batch,
                             ["customer_id"], ["src_file", "src_row"], load_ts=d)
    return added.select("customer_id", *cols, "create_dt")


def stamp_insert_job(spark, data_dir, load_ts: dt.datetime | None = None):
    sheet = read_landed(spark, data_dir, "sheet_transactions")
    d = _delivery(sheet, None)
    ids = sheet.select(strict_integer("transaction_id", "transaction_id").alias("transaction_id"),
                       "extracted_at")
    earlier = ids.where(F.col("extracted_at") < zoneless(d)).select("transaction_id")
    batch = (ids.where(F.col("extracted_at") == zoneless(d)).select("transaction_id").distinct()
             .join(earlier, "transaction_id", "left_anti"))
    return stamp_insert(batch, load_ts)


def stamp_update_job(spark, data_dir):
    sheet = read_landed(spark, data_dir, "sheet_transactions")
    merged = W.product_merge(W.product_delivery_batches(sheet))
    return merged.select("product_id", "create_dt", "update_dt", "times_loaded")


def upsert_change_log_job(spark, data_dir):
    sheet = read_landed(spark, data_dir, "sheet_transactions")
    batches = W.product_delivery_batches(sheet)
    w = Window.partitionBy("product_id").orderBy("extracted_at")
    prev = batches.select("product_id", "extracted_at", *S.PRODUCT_ATTRIBUTES,
                          F.lag(F.struct(*S.PRODUCT_ATTRIBUTES)).over(w).alias("_prev"),
                          F.row_number().over(w).alias("_n"))
    differs = reduce(lambda a, b: a | b, [~F.col(a).eqNullSafe(F.col(f"_prev.{a}"))
                                          for a in S.PRODUCT_ATTRIBUTES])
    change = (F.when(F.col("_n") == 1, "inserted").when(differs, "changed")
              .otherwise("unchanged"))
    return prev.select("product_id", "extracted_at", change.alias("change"))


# --- warehouse loads through storage -------------------------------------------

def load_products_job(spark, data_dir):
    store = _start(spark, "load-products")
    W.load_products(store, read_landed(spark, data_dir, "sheet_transactions"))
    return store.read(W.PRODUCTS)


def load_customers_job(spark, data_dir):
    store = _start(spark, "load-customers")
    _, dem, addr = _sheets(spark, data_dir)
    W.load_customers(store, dem, addr)
    return store.read(W.CUSTOMERS)


def load_transactions_job(spark, data_dir):
    store = _start(spark, "load-transactions")
    W.load_transactions(store, read_landed(spark, data_dir, "sheet_transactions"))
    return store.read(W.TRANSACTIONS)


def load_warehouse_job(spark, data_dir):
    store = _start(spark, "load-warehouse")
    sheet, dem, addr = _sheets(spark, data_dir)
    W.load_warehouse(store, sheet, dem, addr)
    parts = [store.read(t).select(F.lit(t).alias("table_name"), F.col(k))
             for t, k in ((W.PRODUCTS, "product_id"), (W.CUSTOMERS, "customer_id"),
                          (W.TRANSACTIONS, "transaction_id"))]
    return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
            .groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count")))


def ensure_table_job(spark, data_dir):
    store = _start(spark, "ensure")
    W.ensure_tables(store, (W.TRANSACTIONS,))
    W.load_transactions(store, read_landed(spark, data_dir, "sheet_transactions"))
    W.ensure_tables(store, (W.TRANSACTIONS,))
    return store.read(W.TRANSACTIONS)


def stage_replace_job(spark, data_dir):
    """Replace the staging table once per delivery, in time order."""
    store = _start(spark, "stage-replace")
    sheet = read_landed(spark, data_dir, "sheet_transactions")
    rows = landed_once(sheet)
    staged = conform(rows, StructType([*S.STG_TRANSACTIONS.fields, rows.schema["extracted_at"]]))
    store.replace_in_turn("stg_transactions", staged, "extracted_at")
    return store.read("stg_transactions")


def append_by_name_job(spark, data_dir):
    store = _start(spark, "append-by-name")
    target = S.text_schema(["CUSTOMER_ID", "ADDRESS", "POSTCODE", "STATE", "COUNTRY",
                            "PROPERTY_VALUATION", "GENDER"])
    store.ensure("stg_customers_wide", target)
    rows = read_landed(spark, data_dir, "customer_address").select(*S.ADDRESS_SHEET_COLUMNS)
    store.append("stg_customers_wide", conform(rows, target))
    return store.read("stg_customers_wide")


# --- features ------------------------------------------------------------------

def feature_table_job(spark, data_dir):
    store = _start(spark, "features")
    return _features(spark, data_dir, store)


def full_refresh_job(spark, data_dir):
    store = _start(spark, "full-refresh")
    _features(spark, data_dir, store)
    return _features(spark, data_dir, store).select(*S.ML_DATA.fieldNames())


def encoded_features_job(spark, data_dir):
    store = _start(spark, "encoded")
    encoded, _ = PF.store_encoded(store, _features(spark, data_dir, store))
    return encoded


def replace_sink_job(spark, data_dir):
    store = _start(spark, "replace-sink")
    features = _features(spark, data_dir, store)
    store.replace("ml_data_transformed", features)
    encoded, _ = PF.store_encoded(store, features)
    return encoded


def category_vocabulary_job(spark, data_dir):
    return FE.category_vocabulary(_features(spark, data_dir), S.CATEGORY_FEATURES)


def one_hot_job(spark, data_dir):
    products = W.stored_products(read_landed(spark, data_dir, "sheet_transactions"))
    cols = ["product_line", "product_class"]
    vocab = FE.collect_vocabulary(FE.category_vocabulary(products, cols), cols)
    return FE.one_hot(products.select("product_id", *cols), vocab)


def row_index_job(spark, data_dir):
    return dense_index(_features(spark, data_dir).select("transaction_id"), ["transaction_id"])


def assemble_features_job(spark, data_dir):
    store = _start(spark, "assemble")
    encoded, vocab = PF.store_encoded(store, _features(spark, data_dir, store))
    return PF.assembled(encoded, vocab)


def train_test_split_job(spark, data_dir):
    store = _start(spark, "split")
    features = _features(spark, data_dir, store)
    return T.with_split(features, "transaction_id").select("transaction_id", "is_test")


def customer_level_split_job(spark, data_dir):
    store = _start(spark, "customer-split")
    txn, cust = _stored(spark, data_dir)
    rows = PF.feature_rows(txn, cust, AS_OF, ("customer_id",)).select("transaction_id", "customer_id")
    stored = PF.full_refresh(store, "ml_data_by_customer", rows, rows.schema)
    return FE.split_flag(stored, "customer_id").select("transaction_id", "customer_id", "is_test")


def approx_feature_medians_job(spark, data_dir):
    return FE.approx_medians(_features(spark, data_dir), S.NUMERIC_FEATURES)


def approx_category_cardinality_job(spark, data_dir):
    """One HyperLogLog++ sketch per column (relative error about 1%), built as a
    grouped aggregation over (column_name, value) pairs: each map task keeps one
    small sketch per column, and only the sketches are shuffled."""
    dem = read_landed(spark, data_dir, "customer_demographic")
    cols = ["first_name", "last_name", "gender", "job_title", "job_industry_category",
            "wealth_segment", "owns_car"]
    pairs = dem.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
        .alias("kv")).select("kv.*")
    return pairs.groupBy("column_name").agg(
        F.approx_count_distinct("value", 0.01).cast("double").alias("distinct_values"))


# --- model ---------------------------------------------------------------------

def _fit_on_split(spark, data_dir, label):
    store = _start(spark, label)
    features = _features(spark, data_dir, store)
    split = T.with_split(features, "transaction_id")
    model, vocab, medians = T.fit_model(features, split.where(~F.col("is_test")))
    return store, features, split, model, vocab, medians


def forest_fit_job(spark, data_dir):
    store, features, _, model, vocab, medians = _fit_on_split(spark, data_dir, "forest-fit")
    T.save_model(store, model, features, vocab, medians, "forest-fit", dt.datetime.now())
    names = FO.feature_names(S.NUMERIC_FEATURES, vocab)
    return spark.createDataFrame(FO.importances(model, names), "feature string, importance double")


def predict_class_job(spark, data_dir):
    _, _, split, model, _, _ = _fit_on_split(spark, data_dir, "predict-class")
    scored = FO.score(model, split.where(F.col("is_test")), ["transaction_id", S.LABEL])
    return scored.select("transaction_id", "online_order", "prediction")


def predict_probability_job(spark, data_dir):
    _, _, split, model, _, _ = _fit_on_split(spark, data_dir, "predict-probability")
    scored = FO.score(model, split.where(F.col("is_test")), ["transaction_id", S.LABEL])
    return scored.select("transaction_id", "online_order", "probability")


def train_and_evaluate_job(spark, data_dir):
    store = _start(spark, "train")
    run = T.train_and_evaluate(store, _features(spark, data_dir, store))
    return spark.createDataFrame([(m, float(run["metrics"][m])) for m in T.METRIC_NAMES],
                                 "metric string, value double")


def run_metrics_job(spark, data_dir, runs: int = 2):
    store = _start(spark, "run-metrics")
    features = _features(spark, data_dir, store)
    for _ in range(runs):
        T.train_and_evaluate(store, features)
    return store.read("run_metrics")


def batch_score_job(spark, data_dir):
    store = _start(spark, "batch-score")
    features = _features(spark, data_dir, store)
    T.train_and_evaluate(store, features)
    return T.batch_score(store, features)


def tune_forest_job(spark, data_dir):
    store = _start(spark, "tune-forest")
    rows = PF.feature_rows(*_stored(spark, data_dir), AS_OF, ("customer_id",))
    return T.tune_forest(store, PF.full_refresh(store, "ml_data_by_customer", rows, rows.schema))


def score_saved_model_job(spark, data_dir):
    store = _start(spark, "score-saved")
    features = _features(spark, data_dir, store)
    T.train_and_evaluate(store, features)
    T.train_and_evaluate(store, features)
    run, model = T.load_newest_model(store)
    scored = FO.score(model, T.checked_input(features, run), ["transaction_id"])
    return scored.select("transaction_id", F.lit(run["run_id"]).alias("run_id"),
                         F.col("prediction").alias("online_order"))


def score_latest_batch_job(spark, data_dir):
    store = _start(spark, "score-latest")
    features = _features(spark, data_dir, store)
    T.train_and_evaluate(store, features)
    sheet = read_landed(spark, data_dir, "sheet_transactions")
    latest = sheet.agg(F.max("extracted_at")).collect()[0][0]
    txn = W.stored_transactions(sheet)
    recent = txn.where(F.col("create_dt") == zoneless(latest)).select("transaction_id")
    run, model = T.load_newest_model(store)
    scored = FO.score(model, T.checked_input(features, run).join(recent, "transaction_id", "left_semi"),
                      ["transaction_id"])
    return scored.select("transaction_id", F.col("prediction").alias("online_order"))


# --- catalogue -------------------------------------------------------------------

def _pages(spark, data_dir):
    return read_landed(spark, data_dir, "catalogue_pages")


def explode_tiles_job(spark, data_dir):
    return C.page_tiles(_pages(spark, data_dir)).select("page_id", "tile_position", "tile_class")


def extract_fields_job(spark, data_dir):
    return C.extract_fields(_pages(spark, data_dir))


def pages_until_empty_job(spark, data_dir):
    return C.pages_until_empty(_pages(spark, data_dir))


def catalogue_extract_job(spark, data_dir):
    store = _start(spark, "catalogue")
    return C.store_catalogue(store, _pages(spark, data_dir))


def catalogue_fetch_failures_job(spark, data_dir):
    return C.fetch_failures(_pages(spark, data_dir))


def web_price_typed_job(spark, data_dir):
    products, _ = C.catalogue_extract(_pages(spark, data_dir))
    return products.select("category", "page_number", "tile_position", "item_name",
                           C.price_value("price").alias("price_value"))


def fetch_pages_job(spark, data_dir):
    return C.fetch_plan(read_landed(spark, data_dir, "crawl_requests"))


def union_all_job(spark, data_dir):
    """Extractions produced separately per fetch month, concatenated."""
    pages = _pages(spark, data_dir)
    months = sorted(r[0] for r in pages.select(F.trunc("fetched_at", "month")).distinct().collect())
    frames = []
    for i, m in enumerate(months):
        upper = months[i + 1] if i + 1 < len(months) else None
        part = pages.where(F.col("fetched_at") >= F.lit(m))
        if upper is not None:
            part = part.where(F.col("fetched_at") < F.lit(upper))
        frames.append(C.extract_fields(part))
    return C.union_extractions(frames)


# --- descriptive reports -----------------------------------------------------------

def customer_channel_mix_job(spark, data_dir):
    return R.customer_channel_mix(_features(spark, data_dir))


def product_price_history_job(spark, data_dir):
    batches = W.product_delivery_batches(read_landed(spark, data_dir, "sheet_transactions"))
    return R.product_price_history(batches)


# --- reports on the stored warehouse ---------------------------------------------

def _stored_warehouse(spark, data_dir, label: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    store = _start(spark, label)
    W.load_warehouse(store, *_sheets(spark, data_dir))
    return store.read(W.TRANSACTIONS), store.read(W.PRODUCTS), store.read(W.CUSTOMERS)


def sales_cube_job(spark, data_dir):
    return SA.sales_cube(*_stored_warehouse(spark, data_dir, "sales-cube"))


def customer_history_job(spark, data_dir):
    _, demographic, addresses = _sheets(spark, data_dir)
    return SA.customer_history(demographic, addresses)


def customer_value_scores_job(spark, data_dir, as_of: dt.date = AS_OF):
    return SA.customer_value_scores(*_stored_warehouse(spark, data_dir, "value-scores"), as_of)


def withdraw_delivery_job(spark, data_dir, delivery: dt.datetime | None = None):
    """Load all deliveries, then withdraw one: by default the last but one, or the only one."""
    store = _start(spark, "withdraw")
    sheets = _sheets(spark, data_dir)
    W.load_warehouse(store, *sheets)
    delivery = delivery or W.delivery_times(sheets[0])[-2:][0]
    return WD.withdraw_delivery(store, *sheets, delivery)


# --- habits and the watch over the model -------------------------------------------

def also_bought_job(spark, data_dir):
    return B.also_bought(W.stored_transactions(read_landed(spark, data_dir, "sheet_transactions")))


def sales_forecast_job(spark, data_dir):
    store = _start(spark, "sales-forecast")
    W.load_transactions(store, read_landed(spark, data_dir, "sheet_transactions"))
    return FC.sales_forecast(store.read(W.TRANSACTIONS))


def order_history_features_job(spark, data_dir):
    store = _start(spark, "order-history")
    W.load_transactions(store, read_landed(spark, data_dir, "sheet_transactions"))
    return B.order_history(store.read(W.TRANSACTIONS))


def _features_by_delivery(spark, data_dir, store: TableStore) -> DataFrame:
    """Stored feature rows with the delivery of their transaction."""
    txn, cust = _stored(spark, data_dir)
    rows = PF.feature_rows(txn, cust, AS_OF).select(*PF.FEATURE_COLUMNS).join(
        txn.select("transaction_id", F.col("create_dt").alias("extracted_at")), "transaction_id")
    return PF.full_refresh(store, "ml_data_by_delivery", rows, rows.schema)


def feature_drift_job(spark, data_dir):
    return MO.feature_drift(_features_by_delivery(spark, data_dir, _start(spark, "feature-drift")))


def promote_retrained_model_job(spark, data_dir):
    store = _start(spark, "promote-model")
    return MO.promote_retrained_model(store, _features_by_delivery(spark, data_dir, store))
