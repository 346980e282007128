"""Exact and near-duplicate detection against brute force. The texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm import components, exact_dedup, simhash

SCHEMA = "doc_id long, text string, owner string, row string"
ROWS = [(5, "a  b\n c", None, "x"), (3, "a b c", "o", "x"), (None, "a b c", "o", None), (7, None, None, None), (2, "", "", "y"),
        (9, " ", "z", "z"), (3, "a b c", "o", "x"), (11, "long " * 50_000, "o", "o"), (12, "long " * 50_000, "o", "o")]


def test_exact_copies_keep_the_smallest_id(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    found = exact_dedup.find_copies(docs, table_bytes=400).collect()
    assert len(found) == len(ROWS)
    groups = {(r.keep_id, r.group_size) for r in found}
    assert groups == {(3, 4), (2, 2), (9, 1), (11, 2)}
    assert sum(r.kept for r in found) == 4
    kept = exact_dedup.drop_copies(docs, table_bytes=400)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 9, 11]
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def test_batches_longer_than_a_slice(spark):
    docs = spark.range(0, 5000, 1, 2).select(F.col("id").alias("doc_id"), F.concat(F.lit("é "), F.col("id") % 1700).alias("text"))
    found = exact_dedup.find_copies(docs, table_bytes=40_000).collect()
    assert len(found) == 5000 and all(r.keep_id == r.doc_id % 1700 for r in found)
    assert exact_dedup.drop_copies(docs).count() == 1700


def test_table_compares_whole_contents():
    table = exact_dedup.ContentTable(slots=4)
    for i in range(50):
        table.add(1, str(i).encode(), i)  # one hash code for all
    assert [table.owner(1, str(i).encode()) for i in range(51)] == [*range(50), None]


def _brute_groups(codes, radius):
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for a in codes:
        for b in codes:
            if a < b and bin(a ^ b).count("1") <= radius:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {c: find(c) for c in codes}


def test_near_links_connect_what_brute_force_connects(spark):
    rng = random.Random(3)
    codes = {0}
    for _ in range(40):
        base = rng.getrandbits(63)
        for _ in range(rng.choice([1, 2, 12])):
            for bit in rng.sample(range(63), rng.choice([1, 3, 4, 5])):
                base ^= 1 << bit
            codes.add(base)
    frame = spark.createDataFrame([(c,) for c in codes], "code long")
    brute = {c: r for c, r in _brute_groups(codes, 4).items()}
    for piece in (4, simhash.PIECE):  # many pieces to a shard, and one
        groups = components.connected_components(simhash.near_links(frame, 4, piece))
        found = {c: c for c in codes} | {r.node: r.root for r in groups.collect()}
        assert found == brute


def test_simhash_is_the_majority_of_shingle_hashes(spark):
    import xxhash

    words = "The cat sat on the mat, the cat sat on the mat.".split()
    lowered = [w.lower() for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(lowered[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(" ".join(words)) == want
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0
    assert simhash.simhash("Two words") == xxhash.xxh64_intdigest("two words", 42)


def test_near_groups_and_odd_rows(spark):
    rng = random.Random(1)
    long = [f"w{rng.randrange(900)}" for _ in range(3000)]
    near = long[:1500] + ["changed"] + long[1501:]
    rows = [(4, " ".join(long), "a", "r"), (2, " ".join(near), None, "r"), (None, None, None, None), (8, "", "a", "b"),
            (8, "", "a", "b"), (1, "quite another text of some words", "a", "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((str(r.doc_id), r.component_id) for r in simhash.near_groups(docs).collect())
    assert found == [("1", 1), ("2", 2), ("4", 2), ("8", 8), ("8", 8), ("None", 8)]
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 8]
    assert simhash.near_groups(docs.limit(0)).count() == 0


def test_components_of_a_path(spark):
    path = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in components.connected_components(path).collect()} == {(i, 0) for i in range(301)}


def test_trees_find_every_near_code():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 1 << 12, 300).astype(np.uint64)
    codes = np.unique(codes)
    shard = np.zeros(len(codes), np.int64)
    pairs = {(int(q), int(r)) for a, b in simhash.Forest(shard, codes).near(shard, codes, 2) for q, r in zip(a, b)}
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    assert pairs == {(int(a), int(b)) for a, b in zip(*np.nonzero(near))}
