import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from spokeline.functions import (age_days, boolean_code, prefix_code, safe_boolean, safe_date,
                                 safe_integer, safe_real, strict_integer, stringify, value_code)


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {dtype}")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_safe_date(spark):
    values = ["2017-02-25", "2017-02-25 00:00:00", "2017/02/25", "2017-2-5", "1843-12-21",
              "2017-02-30", "25-02-2017", "NaT", "", "2017", "45325", " 2024.2.5x", "2024-13-01",
              "31-03-2024", None, "0000-01-01"]
    got = _apply(spark, safe_date, values)
    d = dt.date
    assert got == [d(2017, 2, 25), d(2017, 2, 25), d(2017, 2, 25), d(2017, 2, 5), d(1843, 12, 21),
                   None, None, None, None, None, None, d(2024, 2, 5), None, None, None, None]


def test_safe_integer(spark):
    values = ["2.5", "-2.5", "2.49", "12.0", "1e3", " 7 ", "", "nan", "2147483647.5", "x", None]
    assert _apply(spark, safe_integer, values) == [3, -3, 2, 12, 1000, 7, None, None, None,
                                                   None, None]


def test_safe_real(spark):
    values = ["71.49", " 2 ", "NaN", "inf", "-Infinity", "nan", "", "1,5", "1.5f", "1_0",
              "1e50", "1e-50", ".5", "0", "2,385.00"]
    got = _apply(spark, safe_real, values)
    assert got[0] == pytest.approx(71.49, rel=1e-6)
    assert got[1] == 2.0
    assert math.isnan(got[2])
    assert got[3] == float("inf") and got[4] == float("-inf")
    assert got[5:12] == [None] * 7
    assert got[12] == 0.5 and got[13] == 0.0 and got[14] is None


def test_safe_boolean(spark):
    trues = ["True", " yes ", "on", "tr", "y", "1", "TRUE"]
    falses = ["False", "off", "of", "fal", "0", "n", " FALSE"]
    nulls = ["o", "1.0", "", "nan", "Y1", None]
    got = _apply(spark, safe_boolean, trues + falses + nulls)
    assert got == [True] * len(trues) + [False] * len(falses) + [None] * len(nulls)


def test_strict_integer_values(spark):
    assert _apply(spark, lambda c: strict_integer(c, "id"), ["01", " 42 ", "-7", "042"]) == [
        1, 42, -7, 42]


@pytest.mark.parametrize("bad", ["12.0", "", "x", None])
def test_strict_integer_fails_the_job(spark, bad):
    with pytest.raises(Exception, match="not an integer"):
        _apply(spark, lambda c: strict_integer(c, "id"), ["1", bad])


def test_codes(spark):
    genders = ["F", "Female", "Femal", "M", "Male", "U", "female", " Male", ""]
    assert _apply(spark, prefix_code, genders) == [0, 0, 0, 1, 1, None, None, None, None]
    cars = ["Yes", "No", "yes", "", "N/A", " Yes"]
    assert _apply(spark, value_code, cars) == [1, 0, None, None, None, None]
    assert _apply(spark, boolean_code, [True, False, None], "boolean") == [1, 0, None]


def test_age_days(spark):
    got = _apply(spark, lambda c: age_days(c, "2024-01-01"), [dt.date(2000, 1, 1), None], "date")
    assert got == [8766, None]


def test_stringify(spark):
    df = spark.createDataFrame([(5, dt.date(2017, 2, 25), True, "x"), (None, None, False, None)],
                               "i long, d date, b boolean, s string")
    got = df.select(stringify("i", "bigint"), stringify("d", "date"), stringify("b", "boolean"),
                    stringify("s", "string")).collect()
    assert [tuple(r) for r in got] == [("5", "2017-02-25 00:00:00", "True", "x"),
                                       ("", "", "False", "")]


def test_safe_integer_zero_with_any_exponent(spark):
    texts = ["0e60", "-0.0E+99", " 00e-80 ", "0", "1e60"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(safe_integer("t")).collect()
    assert [r[0] for r in rows] == [0, 0, 0, 0, None]
