"""Source mixing on small made-up tables."""

from __future__ import annotations

from salesmart.llm import mixing


def _targets(sizes, share=1.5, most=2):
    """Resharing by weight, step by step."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, target, free = share * sum(sizes.values()), {}, set(names)
    while free:
        level = (total - sum(target.values())) / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > most * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in above}
        free -= above
    return target


def test_targets_and_budgets(spark):
    sources = {"a": 40, "b": 900, "é": 300, "Z": 500, None: 250}
    rows = [(i * 10 + j, "w " * (j % 7), s, "extra") for j, (s, n) in enumerate(sources.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key string")
    found = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(found) == len(rows)
    sizes = {s: sum(r.size for r in found if r.source == s) for s in sources}
    want = _targets(sizes)
    for s in sources:
        own = [r for r in found if r.source == s]
        assert all(abs(r.target - want[s]) < 1e-6 and r.source_size == sizes[s] and r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - want[s]) <= 6
    again = mixing.mix(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in found)
    drawn = mixing.draw_mix(docs)
    assert drawn.columns == docs.columns
    assert sum(len(r.text.split()) for r in drawn.collect()) == sum(r.taken for r in found)


def test_odd_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mix(spark.createDataFrame([], schema)).count() == 0
    rows = mixing.mix(spark.createDataFrame([(None, None, None), (1, "", "a"), (1, "", "a")], schema)).collect()
    assert [(r.size, r.target, r.taken) for r in rows] == [(0, 0.0, 0)] * 3


def test_a_dominant_source_is_cut_in_ranges(spark, monkeypatch):
    rows = [(i, "w " * (i % 5), "big" if i % 10 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    whole = sorted((r.doc_id, r.taken) for r in mixing.mix(docs).collect())
    monkeypatch.setattr(mixing, "RANGE_ROWS", 50)
    assert sorted((r.doc_id, r.taken) for r in mixing.mix(docs).collect()) == whole
    items = docs.selectExpr("source", "xxhash64(doc_id) AS key", "1L AS size")
    plan = mixing.source_cuts(items, spark.createDataFrame([("big", 2700, 900.0), ("small", 300, 30.0)],
                                                           "source string, source_size long, target double"))
    steps = plan._jdf.queryExecution().executedPlan().toString()
    sorts = [line for line in steps.splitlines() if "Window" in line and "size" in line]
    assert any("[source#" in line and "range#" in line.split("specifiedwindowframe")[-1] for line in sorts)
