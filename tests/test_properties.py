"""Laws of the merges, plan checks, and generated-text checks of the casts."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokeline import jobs
from spokeline.functions import safe_boolean, safe_date, safe_integer
from spokeline.operators.keyed import insert_if_absent, upsert

T0, T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
SCHEMA = "k long, v string, create_dt timestamp_ntz, update_dt timestamp_ntz"


def _state(df):
    return sorted((r["k"], r["v"], r["create_dt"], r["update_dt"]) for r in df.collect())


def test_repeating_upsert_changes_only_update_time(spark):
    target = spark.createDataFrame([(1, "a", T0, T0), (2, "b", T0, T0)], SCHEMA)
    batch = spark.createDataFrame([(2, None), (3, "c")], "k long, v string")
    once = upsert(target, batch, ["k"], load_ts=T1)
    twice = upsert(spark.createDataFrame(once.collect(), SCHEMA), batch, ["k"], load_ts=T2)
    a, b = _state(once), _state(twice)
    assert [(k, v, c) for k, v, c, _ in a] == [(k, v, c) for k, v, c, _ in b]
    assert [u for k, _, _, u in b if k in (2, 3)] == [T2, T2]


def test_repeating_insert_if_absent_changes_nothing(spark):
    target = spark.createDataFrame([(1, "a", T0, T0)], SCHEMA)
    batch = spark.createDataFrame([(1, "x", 1), (2, "y", 2)], "k long, v string, o int")
    once = insert_if_absent(target, batch, ["k"], ["o"], load_ts=T1)
    twice = insert_if_absent(spark.createDataFrame(once.collect(), SCHEMA), batch, ["k"], ["o"],
                             load_ts=T2)
    assert _state(once) == _state(twice)


def test_relational_jobs_run_without_python(spark, sf001):
    for name in ["feature_table", "load_transactions", "transaction_id_conflicts",
                 "product_attribute_conflicts", "stage_cast_audit", "row_index", "upsert"]:
        plan = getattr(jobs, f"{name}_job")(spark, sf001)._jdf.queryExecution().executedPlan()
        text = plan.toString()
        assert "EvalPython" not in text and "MapInPandas" not in text, name


_TEXT = st.lists(st.sampled_from(list("0123456789+-.eE /x ")), max_size=12).map("".join)


def _ref_integer(s):
    m = re.fullmatch(r"\s*([+-]?\d+(\.\d*)?([eE][+-]?\d+)?)\s*", s)
    if not m:
        return None
    try:
        v = Decimal(m.group(1)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return int(v) if -2**31 <= v < 2**31 else None


def _ref_date(s):
    m = re.match(r"\s*(\d{4})[-/.](\d{1,2})[-/.](\d{1,2})(\D|$)", s)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def _ref_boolean(s):
    t = s.strip().lower()
    if t in {"t", "tr", "tru", "true", "y", "ye", "yes", "on", "1"}:
        return True
    if t in {"f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0"}:
        return False
    return None


@settings(max_examples=5, deadline=None)
@given(st.lists(_TEXT, min_size=50, max_size=200))
def test_safe_integer_matches_reference_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(safe_integer("s")).collect()]
    assert got == [_ref_integer(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.builds(lambda y, m, d, sep, tail: f"{y}{sep}{m}{sep}{d}{tail}",
                          st.integers(0, 9999).map(lambda y: f"{y:04d}"),
                          st.integers(0, 14).map(str), st.integers(0, 33).map(str),
                          st.sampled_from(["-", "/", ".", " "]),
                          st.sampled_from(["", " 00:00:00", "x", "5"])),
                min_size=50, max_size=200))
def test_safe_date_matches_reference_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(safe_date("s")).collect()]
    assert got == [_ref_date(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.sampled_from(["t", "TRUE", " yes ", "on", "of", "o", "off", "1", "0", "1.0",
                                 "nan", "", "N", "no ", "falsE", "fals", "y", "ye", "x"]),
                min_size=20, max_size=60))
def test_safe_boolean_matches_reference_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(safe_boolean("s")).collect()]
    assert got == [_ref_boolean(t) for t in texts]


def test_split_is_disjoint_and_complete(spark, sf01):
    split = jobs.train_test_split_job(spark, sf01)
    n = split.count()
    assert split.select("transaction_id").distinct().count() == n
    assert split.where("is_test").count() == -(-4 * n // 10)
    customers = jobs.customer_level_split_job(spark, sf01)
    mixed = customers.groupBy("customer_id").agg(F.countDistinct("is_test").alias("k"))
    assert mixed.where("k > 1").count() == 0


def test_approx_medians_within_rank_band(spark, sf01):
    features = jobs._features(spark, sf01)
    approx = {r["feature"]: r["median"] for r in jobs.approx_feature_medians_job(spark, sf01).collect()}
    for feature, median in approx.items():
        col = F.col(feature)
        stats = features.agg(F.count(col).alias("m"), F.count_if(col < median).alias("below"),
                             F.count_if(col <= median).alias("upto")).collect()[0]
        m = stats["m"]
        # some rank r in (below, upto] of the median value lies within 0.001 m of m/2
        assert stats["below"] < stats["upto"]
        assert stats["below"] + 1 <= m / 2 + 0.001 * m and stats["upto"] >= m / 2 - 0.001 * m


def test_approx_cardinality_within_five_percent(spark, sf01):
    dem = spark.read.parquet(f"{sf01}/customer_demographic.parquet")
    for r in jobs.approx_category_cardinality_job(spark, sf01).collect():
        exact = dem.select(r["column_name"]).distinct().count()
        assert abs(r["distinct_values"] - exact) <= 0.05 * exact
