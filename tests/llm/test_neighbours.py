"""Nearest neighbours against brute force."""

from collections import defaultdict

import numpy as np

from voxlake.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, id string, v string, score int"


def answers(df):
    found = defaultdict(list)
    for r in df.orderBy("query_id", "rank").collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    return found


def test_recall_and_scores(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((12, 24))
    points = (centres[draw.integers(0, 12, 1500)] + draw.standard_normal((1500, 24)) * draw.choice([0.05, 1.5], (1500, 1))).astype(np.float32)
    points[200:300] = points[200]  # copies
    rows = [(n, p.tolist(), "x", "y", 1) for n, p in enumerate(points)]
    stored = spark.createDataFrame(rows, SCHEMA)
    found = answers(neighbours.nearest(stored, stored.filter("vec_id % 20 = 0"), 10))
    assert set(found) == set(range(0, 1500, 20))
    exact, hits = points.astype(np.float64), 0
    for query, best in found.items():
        products = exact @ exact[query]
        products[query] = -np.inf
        hits += len({v for _, v, _ in best} & set(np.lexsort((np.arange(1500), -products.round(9)))[:10].tolist()))
        assert [r for r, _, _ in best] == list(range(1, 11))
        assert np.allclose([s for _, _, s in best], products[[v for _, v, _ in best]], rtol=1e-12)
        assert best == sorted(best, key=lambda x: (-x[2], x[1]))
    assert hits >= 0.9 * 10 * len(found)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, [0.0, 0.0]), (3, None), (4, [None, 1.0]), (5, [nan, 1.0]),
               (6, [inf, 1.0]), (7, []), (8, [2.0, 0.0]), (9, [-1.0, 0.0]), (10, [2.0, 0.0]), (None, [1.0, 1.0]), (11, [1.0, 2.0, 3.0])]
    stored = spark.createDataFrame([(i, v, None, None, None) for i, v in vectors], SCHEMA)
    found = answers(neighbours.nearest(stored, stored, 3))
    assert found[0] == [(1, 8, 2.0), (2, 10, 2.0), (3, 1, 0.5)]
    assert found[9] == [(1, 1, -0.5), (2, 0, -1.0), (3, 8, -2.0)]
    assert set(found) == {0, 1, 8, 9, 10}
    assert neighbours.nearest(stored.limit(0), stored, 3).count() == 0
    assert neighbours.nearest(stored, stored.limit(0), 3).count() == 0
