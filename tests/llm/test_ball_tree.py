"""Highest inner products against a search through all rows. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from salesmart.llm import ball_tree
from salesmart.llm.vectors import integer_vectors

SCHEMA = "vec_id long, embedding array<float>, score int"


def _brute_force(rows, k, scale=8):
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * scale) for i, v, _ in rows}
    found = set()
    for q in (i for i in whole if i % 5 == 0):
        order = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k]
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)}
    return found


def _rows(n, seed, dims=6):
    pick = np.random.default_rng(seed)
    centers = pick.normal(size=(9, dims))
    vectors = (centers[pick.integers(0, 9, n)] + 0.1 * pick.normal(size=(n, dims))).round(1)
    vectors[: n // 3] = vectors[0]  # one vector is very common
    return [(i, v, 0) for i, v in zip(pick.permutation(n).tolist(), vectors.tolist())]


def test_equal_to_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ball_tree, "SHARD_ROWS", 60)
    monkeypatch.setattr(ball_tree, "QUERY_ROWS", 25)
    monkeypatch.setattr(ball_tree, "LEAF_ROWS", 4)
    rows = _rows(500, 3)
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 8)
    found = ball_tree.highest_products(vectors, vectors.where("id % 5 = 0"), 7)
    assert {tuple(r) for r in found.collect()} == _brute_force(rows, 7)


def test_bounds_skip_most_points():
    rows = _rows(4000, 1)
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]) * 1000 // 1
    tree = ball_tree.build(ids, vectors)
    bounds = ball_tree.upper_bounds(tree, vectors[-50:])
    scored = [ball_tree.search(tree, int(i), v, b, 10)[1] for i, v, b in zip(ids[-50:], vectors[-50:], bounds)]
    assert np.mean(scored) < 0.25 * len(rows)
    scores = vectors @ tree["vectors"].T
    for i, bound in zip(range(-50, 0), bounds):
        for ball, start in enumerate(tree["starts"]):
            assert scores[i, start:start + tree["counts"][ball]].max() <= bound[ball]


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (5, None), (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (None, [1.0, 1.0]),
            (9, [3.0]), (9, [3.0]), (10, [-1.0, 0.5])]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding", 1)
    found = ball_tree.highest_products(vectors, vectors.where("id % 5 = 0"), 7).collect()
    assert {tuple(r) for r in found} == {(0, 1, 9, 3), (0, 2, 10, -1), (10, 1, 0, -1), (10, 2, 9, -3)}
    none = vectors.limit(0)
    assert ball_tree.highest_products(none, none, 3).count() == 0
    assert ball_tree.highest_products(vectors, none, 3).count() == 0
