import numpy as np
import pytest

from spokeline.llm import norm_buckets
from spokeline.llm.norm_buckets import top_k

SCHEMA = "vec_id long, embedding array<double>, score string"


def by_definition(queries, candidates, k):
    def usable(v):
        return v is not None and None not in v and np.isfinite(v).all()
    found = []
    for q, v, _ in queries:
        if usable(v):
            scored = sorted((-float(np.dot(v, w)), i) for i, w, _ in candidates if usable(w) and i != q)
            found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("rows_in_bucket, spread", [(4096, 1), (16, 1), (16, 40)])
def test_equals_full_scan(spark, monkeypatch, rows_in_bucket, spread):
    monkeypatch.setattr(norm_buckets, "BUCKET_ROWS", rows_in_bucket)
    draw = np.random.default_rng(spread)
    rows = [(i, np.floor(draw.normal(size=6) * draw.uniform(1, spread) * 8).tolist(), "old") for i in range(240)]
    rows += [(500 + i, rows[3][1], None) for i in range(60)] + [(600, [0.0] * 6, None)]
    rows += [(700, None, None), (701, [None] + [1.0] * 5, None), (702, [float("nan")] * 6, None),
             (703, [float("inf")] * 6, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = top_k(table.where("vec_id % 10 = 0"), table, 7).collect()
    assert sorted(map(tuple, found)) == by_definition([r for r in rows if r[0] % 10 == 0], rows, 7)


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [3.0, 0.0], None)], SCHEMA)
    assert [tuple(r) for r in top_k(table, table, 5).orderBy("query_id").collect()] == [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]
    assert top_k(table, table.limit(0), 5).count() == top_k(table.limit(0), table, 5).count() == 0


def test_fractional_vectors_find_all_their_matches(spark):
    draw = np.random.default_rng(1)
    centre = draw.normal(size=64)
    rows = [(i, (centre + 0.3 * draw.normal(size=64)).tolist(), None) for i in range(400)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in top_k(table, table, 20).orderBy("query_id", "rank").collect()]
    expected = by_definition(rows, rows, 20)
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in found], [r[3] for r in expected])
