import math
import random

import numpy as np
import pytest

from bondline.operators import neighbours, partition_tree


def points(draw, n):
    """Made-up rows: two labels, crowds of equal rows, a coarse lattice with many equal distances, one far outlier."""
    rows = [(i, i % 7 % 2, draw.gauss(0, 50), draw.gauss(0, 1)) for i in range(n)]
    rows += [(1000 + i, 0, 3.0, 0.5) for i in range(n)]
    rows += [(2000 + i, 1, float(i % 6), float(i // 6 % 6)) for i in range(n)]
    return [*rows, (3000, 1, 1e7, -1e7), (3001, 2, 0.0, 0.0), (3002, 2, -0.0, 4.0), (3003, 3, 1.0, 1.0)]



@pytest.mark.parametrize("task_points, leaf_points", [(1 << 14, 1024), (20, 8)])
def test_neighbours_equal_brute_force(spark, monkeypatch, task_points, leaf_points):
    monkeypatch.setattr(neighbours, "TASK_POINTS", task_points)
    monkeypatch.setattr(partition_tree, "LEAF_POINTS", leaf_points)
    rows = points(random.Random(5), 150)
    table = spark.createDataFrame([(i, -i, *rest) for i, *rest in rows], "id long, back long, label int, a double, b double")
    missing = spark.createDataFrame([(9000, -9000, 0, None, 1.0), (9001, -9001, 0, math.nan, 1.0)], table.schema)
    found = {}
    for r in neighbours.exact_knn(table.union(missing), ["id"], ["a", "b"], 4, group=["label"], tie=["id"]).collect():
        found.setdefault(r.id, {})[r["rank"]] = (r.n_id, r.distance)
    for row in rows:
        expected = sorted(((o[0], math.dist(row[2:], o[2:])) for o in rows if o[1] == row[1] and o[0] != row[0]), key=lambda o: (o[1], o[0]))[:4]
        assert [n[0] for _, n in sorted(found.get(row[0], {}).items())] == [o[0] for o in expected]
        assert [n[1] for _, n in sorted(found.get(row[0], {}).items())] == pytest.approx([o[1] for o in expected])
    assert not found.keys() & {9000, 9001}
    assert neighbours.exact_knn(table.limit(0), ["id"], ["a", "b"], 4).count() == 0


def test_search_does_not_widen_with_an_outlier(monkeypatch):
    monkeypatch.setattr(partition_tree, "LEAF_POINTS", 64)
    compared = []
    monkeypatch.setattr(partition_tree, "compare", lambda q, r, p, *rest, old=partition_tree.compare: compared.append(len(q) * len(p)) or old(q, r, p, *rest))
    draw = np.random.default_rng(1)
    cloud = draw.normal(size=(8000, 3))
    work = []
    for far in (10.0, 1e9):
        compared.clear()
        held = np.vstack([cloud, [far, far, far]])
        partition_tree.search(held, np.full(len(held), np.inf), held, np.ones(len(held), np.int64), 6)
        work.append(sum(compared))
    assert work[1] < 1.2 * work[0] and work[0] < 8000 * 8000 / 4
