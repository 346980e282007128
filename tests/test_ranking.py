"""Distributed exact ranks and order statistics against brute force on small rows."""

from __future__ import annotations

import math
import random

import pytest

from salesmart.operators import ranking


def _values(seed: int, n: int):
    rnd = random.Random(seed)
    groups = ["a", "b", None, "hot"]
    rows = []
    for _ in range(n):
        g = "hot" if rnd.random() < 0.4 else rnd.choice(groups)
        v = float(rnd.choice([rnd.randint(-5, 5), rnd.random() * 100, 7.0]))
        rows.append((g, v))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_rank_percentiles(spark, seed):
    rows = _values(seed, 600)
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in ranking.nearest_rank_percentiles(df, ["g"], "v", [50, 90, 99], buckets=16).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        assert got[g]["n"] == n
        for p in (50, 90, 99):
            assert got[g][f"p{p}"] == vals[math.ceil(p * n / 100) - 1]


def test_median_by_even_and_odd_groups(spark):
    rows = [("x", 1.0), ("x", 3.0), ("x", 10.0), ("y", 2.0), ("y", 4.0), ("z", 5.0), ("z", 5.0), ("z", 9.0), ("z", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in ranking.median_by(df, ["g"], "v", buckets=4).collect()}
    assert got == {"x": 3.0, "y": 3.0, "z": 5.0}


@pytest.mark.parametrize("above", [False, True])
def test_count_strictly_below(spark, above):
    rnd = random.Random(5)
    vals = [rnd.choice([None, 1.0, 2.0, 2.0, 3.5]) if i % 3 else rnd.random() for i in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double")
    got = {r["id"]: r["c"] for r in ranking.count_strictly_below(df, "v", "c", above=above, buckets=8).collect()}
    for i, v in enumerate(vals):
        if v is None:
            assert got[i] is None
        else:
            expect = sum(1 for w in vals if w is not None and (w > v if above else w < v))
            assert got[i] == expect


def test_weighted_percentiles_equal_expanded_rows(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", None]), float(rnd.randint(0, 30)), rnd.randint(1, 9)) for _ in range(200)]
    weighted = spark.createDataFrame(rows, "g string, v double, w long")
    expanded = spark.createDataFrame([(g, v) for g, v, w in rows for _ in range(w)], "g string, v double")
    a = sorted((tuple(r) for r in ranking.nearest_rank_percentiles(weighted, ["g"], "v", [50, 90], 8, weight="w")
                .collect()), key=str)
    b = sorted((tuple(r) for r in ranking.nearest_rank_percentiles(expanded, ["g"], "v", [50, 90], 8).collect()), key=str)
    assert a == b


def test_small_domain_count_matches_bucketed(spark):
    rnd = random.Random(8)
    rows = [(i, rnd.choice([None, 1, 2, 2, 3, 7, 7, 7])) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, v int")
    for above in (False, True):
        a = {r["id"]: r["c"] for r in ranking.count_strictly_below_small_domain(df, "v", "c", above).collect()}
        b = {r["id"]: r["c"] for r in ranking.count_strictly_below(df, "v", "c", above, buckets=4).collect()}
        assert a == b
