import numpy as np
import pytest

from spokeline.llm import grid_join
from spokeline.llm.grid_join import join_intervals, near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string"


def by_definition(rows, least=0.93):
    usable = {i: (np.array(v, np.float32).astype(float), g) for i, (_, v, g, _) in enumerate(rows)
              if g is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = {i: [j for j, (w, h) in usable.items() if i != j and i in usable and usable[i][1] == h
                 and usable[i][0] @ w / np.sqrt((usable[i][0] @ usable[i][0]) * (w @ w)) >= least]
             for i in range(len(rows))}
    group = {i: rows[i][0] for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    return sorted((rows[i][0], len(links[i]), group[i]) for i in links)


def test_halved_intervals_find_every_pair(monkeypatch):
    monkeypatch.setattr(grid_join, "LEAF_ROWS", 4)
    draw = np.random.default_rng(1)
    a, b = (np.sort(draw.normal(size=(n, 3)), axis=0) for n in (90, 61))
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    found = []
    join_intervals(a, b, 2, np.sqrt(2 - 2 * 0.97) + 1e-9, 0.97, lambda x, y: found.extend(zip(x, y)))
    assert sorted(found) == [tuple(p) for p in np.argwhere(a @ b.T >= 0.97)]


@pytest.mark.parametrize("rows_in_block", [2048, 16])
def test_equals_all_pairs(spark, monkeypatch, rows_in_block):
    monkeypatch.setattr(grid_join, "BLOCK_ROWS", rows_in_block)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(25, 12))
    vectors = [centres[k % 25] + draw.normal(size=12) * 0.25 for k in range(260)]
    rows = [(int(i), [float(x) for x in v * draw.uniform(0.1, 9)], int(k % 3), "old")
            for k, (i, v) in enumerate(zip(draw.permutation(260), vectors))]
    rows += [(1000 + k, rows[0][1], rows[0][2], None) for k in range(40)]
    odd = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11]
    rows += [(2000 + k, v, 1, None) for k, v in enumerate(odd)] + [(3000, rows[0][1], None, None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == by_definition(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r) for r in near_duplicates(spark.createDataFrame([(7, None, 1, None)], SCHEMA)).collect()] == [(7, 0, 7)]
