"""Forecasts equal a plain loop over the weeks."""

import datetime as dt

import pytest

from spokeline.plans.forecast import BAND, WEIGHTS, sales_forecast

MONDAY = dt.date(2024, 1, 1)
SCHEMA = "product_id long, transaction_date date, order_status string"


def sales(product, units):
    return [(product, MONDAY + dt.timedelta(7 * week + n % 7), None if n % 2 else "Approved")
            for week, count in enumerate(units) for n in range(count)]


def expected(units):
    tried = []
    for weight in WEIGHTS:
        level, errors = units[0], 0.0
        for sold in units[1:]:
            errors += (sold - level) ** 2
            level += weight * (sold - level)
        tried.append((errors, weight, level))
    return min(tried)


def test_equals_a_loop(spark):
    weeks = {1: [3, 0, 4, 9, 8, 9, 10, 9], 2: [5] * 8, 3: [0, 0, 0, 0, 2, 0, 0, 1], 4: [0] * 7 + [6]}
    rows = [row for product, units in weeks.items() for row in sales(product, units)]
    # A sale in the week after makes the eighth week a full one and doesn't count itself.
    rows += [(1, MONDAY + dt.timedelta(56), "Approved"), (5, MONDAY + dt.timedelta(57), None),
             (2, MONDAY, " cancelled"), (2, None, "Approved"), (6, MONDAY, "Cancelled")]
    found = {(r.product_id, r.week_start): r for r in sales_forecast(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert set(found) == {(p, MONDAY + dt.timedelta(56 + 7 * n)) for p in weeks for n in range(4)}
    for (product, week), row in found.items():
        units = weeks[product]
        units = units[next(i for i, u in enumerate(units) if u):]
        errors, weight, level = expected(units)
        assert row.expected_units == pytest.approx(level)
        if len(units) == 1:
            assert row.low_units is None and row.high_units is None
            continue
        ahead = (week - MONDAY).days // 7 - 8
        spread = BAND * (errors / (len(units) - 1) * (1 + ahead * weight ** 2)) ** 0.5
        assert (row.low_units, row.high_units) == (pytest.approx(max(0, level - spread)), pytest.approx(level + spread))


def test_no_sales(spark):
    assert sales_forecast(spark.createDataFrame([], SCHEMA)).isEmpty()
