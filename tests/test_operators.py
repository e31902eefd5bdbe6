import datetime as dt
import math
import random

from pyspark.sql import functions as F

from spokeline.operators import features as FE
from spokeline.operators.keyed import insert_if_absent, upsert
from spokeline.operators.relational import conform, dense_index, first_per_key, key_violations, union_all
from spokeline.schemas import text_schema

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 1, 2)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_overwrites_even_with_null(spark):
    target = spark.createDataFrame([(1, "a", T0, T0), (2, "b", T0, T0)],
                                   "k long, v string, create_dt timestamp_ntz, update_dt timestamp_ntz")
    batch = spark.createDataFrame([(2, None), (3, "c")], "k long, v string")
    out = upsert(target, batch, ["k"], load_ts=T1)
    assert _rows(out, "k", "v", "create_dt", "update_dt") == [
        (1, "a", T0, T0), (2, None, T0, T1), (3, "c", T1, T1)]


def test_insert_if_absent_keeps_stored_and_first_repeat(spark):
    target = spark.createDataFrame([(1, "a", T0, T0)],
                                   "k long, v string, create_dt timestamp_ntz, update_dt timestamp_ntz")
    batch = spark.createDataFrame([(1, "x", 1), (2, "y", 2), (2, "z", 3)], "k long, v string, o int")
    out = insert_if_absent(target, batch, ["k"], ["o"], load_ts=T1)
    assert _rows(out, "k", "v", "create_dt", "update_dt") == [(1, "a", T0, T0), (2, "y", T1, T1)]


def test_first_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 20), rnd.randint(0, 5), f"f{rnd.randint(0, 3)}", rnd.randint(0, 50),
             f"v{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "k int, a int, b string, c int, v string")
    got = {r["k"]: (r["a"], r["b"], r["c"], r["v"])
           for r in first_per_key(df, ["k"], ["a", "b", "c"]).collect()}
    want = {}
    for k, a, b, c, v in sorted(rows, key=lambda r: (r[1], r[2], r[3], r[4])):
        want.setdefault(k, (a, b, c, v))
    assert got == want


def test_conform_by_name_ignoring_case(spark):
    df = spark.createDataFrame([("1", "x")], "customer_id string, Address string")
    out = conform(df, text_schema(["CUSTOMER_ID", "ADDRESS", "GENDER"]))
    assert out.columns == ["CUSTOMER_ID", "ADDRESS", "GENDER"]
    assert tuple(out.collect()[0]) == ("1", "x", None)
    bad = spark.createDataFrame([("1",)], "nope string")
    try:
        conform(bad, text_schema(["CUSTOMER_ID"]))
        raise AssertionError("unknown column accepted")
    except ValueError:
        pass


def test_key_violations(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,), (3,)], "k long")
    got = {(r["key_value"], r["row_count"]) for r in key_violations(df, "k").collect()}
    assert got == {(None, 2), (1, 2)}


def test_dense_index(spark):
    ids = random.Random(3).sample(range(100000), 3000)
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(7)
    got = {r["id"]: r["index"] for r in dense_index(df, ["id"]).collect()}
    assert got == {v: i for i, v in enumerate(sorted(ids))}


def test_exact_split_size_and_stability(spark):
    df = spark.createDataFrame([(i,) for i in range(11)], "id long")
    flagged = FE.split_flag(df, "id", 0.4, 0)
    assert flagged.where("is_test").count() == 5
    big = spark.createDataFrame([(i,) for i in range(10007)], "id long")
    a = {r["id"] for r in FE.split_flag(big, "id", 0.4, 0).where("is_test").collect()}
    b = {r["id"] for r in FE.split_flag(big.repartition(5), "id", 0.4, 0).where("is_test").collect()}
    c = {r["id"] for r in FE.split_flag(big, "id", 0.4, 1).where("is_test").collect()}
    assert len(a) == math.ceil(0.4 * 10007) and a == b and a != c


def test_lower_medians(spark):
    df = spark.createDataFrame([(1, None), (5, 2), (3, 2), (2, None), (9, 7)], "a int, b int")
    assert FE.lower_medians(df, ["a", "b"]) == {"a": 3.0, "b": 2.0}


def test_vocabulary_and_indicator_maps(spark):
    df = spark.createDataFrame([("b",), ("a",), ("",), (None,)], "c string")
    vocab = FE.collect_vocabulary(FE.category_vocabulary(df, ["c"]), ["c"])
    assert vocab == {"c": ["", "a", "b"]}
    maps = [r["c"] for r in FE.one_hot(df, vocab).collect()]
    assert maps[3] == {"": 0, "a": 0, "b": 0}
    assert maps[0] == {"": 0, "a": 0, "b": 1}
    spread = FE.spread_indicators(FE.one_hot(df, vocab), vocab)
    assert spread.columns == ["c_", "c_a", "c_b"]


def test_vocabulary_of_any_size(spark):
    df = spark.range(1001).select(F.format_string("v%04d", "id").alias("c"), F.col("id").alias("n"))
    vocabulary = FE.collect_vocabulary(FE.category_vocabulary(df, ["c"]), ["c"])
    encoded = FE.one_hot(df, vocabulary)
    features = encoded.select("n", FE.feature_array(encoded, ["n"], vocabulary, {}).alias("f")).where("n in (0, 1000)").collect()
    assert all(len(r.f) == 1002 and r.f[0] == r.n and r.f.index(1.0, 1) == r.n + 1 and sum(r.f[1:]) == 1 for r in features)


def test_union_all_keeps_repeats_and_matches_names(spark):
    a, b = spark.createDataFrame([(1, "x")], "i int, t string"), spark.createDataFrame([("x", 1), ("y", 2)], "t string, i int")
    assert sorted(map(tuple, union_all([a, b]).collect())) == [(1, "x"), (1, "x"), (2, "y")]
