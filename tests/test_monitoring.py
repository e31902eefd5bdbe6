"""Drift of the model's input, and replacement of the serving model."""

import datetime as dt
import random

import pytest
from spokeline.plans import monitoring as M
from spokeline.plans import training as T
from spokeline.plans.features import FEATURE_COLUMNS

KINDS = {"job_industry_category": "string", "wealth_segment": "string"}
SCHEMA = ", ".join([f"{c} {KINDS.get(c, 'int')}" for c in FEATURE_COLUMNS] + ["extracted_at timestamp_ntz"])


def plain_drift(rows):
    found = {}
    times = sorted({r[-1] for r in rows})
    for at, name in enumerate(FEATURE_COLUMNS[1:], 1):
        for time in times[1:]:
            new, old = [r[at] for r in rows if r[-1] == time], [r[at] for r in rows if r[-1] < time]
            a, b = ([v for v in side if v is not None] for side in (new, old))
            distance = None
            if a and b:
                values = set(a + b)
                if KINDS.get(name):
                    distance = sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in values) / 2
                else:
                    distance = max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in values)
            found[time, name] = (len(new), 1 - len(a) / len(new), distance)
    return found


def test_drift_equals_its_definition(spark):
    draw = random.Random(8)
    value = lambda name, i: draw.choice([None, "", "A", "é", "n/a"]) if KINDS.get(name) else draw.choice([None, i, 3, -2])
    rows = [(i, *[value(c, i % 9) for c in FEATURE_COLUMNS[1:]], dt.datetime(2024, 1, draw.randrange(1, 5), 6)) for i in range(80)]
    rows += [(99, *[None] * (len(FEATURE_COLUMNS) - 1), dt.datetime(2024, 2, 1))]
    found = {(r.extracted_at, r.feature): tuple(r)[2:] for r in M.feature_drift(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = plain_drift(rows)
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == pytest.approx(row), key
