"""Hard negatives against a search through all rows. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from salesmart.llm import hard_negatives
from salesmart.llm.vectors import integer_vectors

SCHEMA = "vec_id long, embedding array<double>, label string, vector string"


def _brute_force(rows, positives=5, negatives=10):
    whole = {i: (np.array(v), label) for i, v, label, _ in rows if label is not None}
    found = set()
    for a in (i for i in whole if i % 10 == 0):
        score = {i: int(whole[a][0] @ v) for i, (v, _) in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][1] == whole[a][1]][:positives]:
            inside = [i for i in order if whole[i][1] != whole[a][1] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(inside[:negatives], 1)}
    return found


def _rows(n, seed, dims=5, spread=3):
    pick = np.random.default_rng(seed)
    centers = pick.integers(-40, 90, (8, dims))
    vectors = centers[pick.integers(0, 8, n)] + pick.integers(-spread, spread + 1, (n, dims))
    vectors[: n // 3] = vectors[0]  # one vector is very common
    labels = [None, "a", "b", "c"]
    return [(i, v, labels[pick.integers(0, 4)], "") for i, v in enumerate(vectors.astype(float).tolist())]


def test_equal_to_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 130)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 15)
    rows = _rows(400, 4)
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 1, "label")
    found = {tuple(r) for r in hard_negatives.mine(vectors, vectors.where("id % 10 = 0")).collect()}
    assert found == _brute_force(rows) and len(found) > 300


def test_bounds_hold_and_save_scores():
    rows = np.array([r[1] for r in _rows(900, 7, spread=1)]) * 50
    anchors, scored = rows[::9], 0
    exact = anchors @ rows.T

    def wanted(anchor, low, high):
        assert (low <= exact[anchor]).all() and (exact[anchor] <= high).all()
        return high >= np.partition(low, -10)[-10]

    for anchor, picked, scores in hard_negatives.bounded_scores(anchors, rows, wanted):
        assert (scores == exact[anchor][picked]).all()
        assert np.isin(np.flatnonzero(exact[anchor] > np.partition(exact[anchor], -10)[-10]), picked).all()
        scored += len(picked)
    assert scored < 0.7 * exact.size


def test_odd_tables(spark):
    empty = integer_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "embedding", 1, "label")
    assert hard_negatives.mine(empty, empty).count() == 0
    rows = [(0, [1.0], "a", ""), (1, [2.0], "a", ""), (1, [2.0], "a", ""), (2, [-1.0], "b", ""), (3, [1.0], "b", ""), (4, None, "b", "")]
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 10, "label")
    found = hard_negatives.mine(vectors, vectors.where("id = 0")).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 3, 200, 100)]
