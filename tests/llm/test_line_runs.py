"""Repeated line runs against brute force. The lines are made up."""

from __future__ import annotations

import random

from salesmart.llm import line_runs


def _brute(texts, min_words):
    """Lines that lie in a run of enough words which also starts earlier."""
    docs = {d: t.split("\n") for d, t in sorted(texts.items())}
    starts = [(d, p) for d in docs for p in range(len(docs[d]))]
    gone = {d: set() for d in docs}
    for i, (d, p) in enumerate(starts):
        best = 0
        for e, q in starts[:i]:
            n = 0
            while p + n < len(docs[d]) and q + n < len(docs[e]) and docs[d][p + n] == docs[e][q + n]:
                n += 1
            best = max(best, n)
        if sum(len(x.split()) for x in docs[d][p:p + best]) >= min_words:
            gone[d] |= set(range(p, p + best))
    return {d: "\n".join(x for i, x in enumerate(docs[d]) if i not in gone[d]) for d in docs}, {d: len(g) for d, g in gone.items()}


def test_same_lines_as_brute_force(spark):
    rng = random.Random(6)
    pool = [" ".join(["w"] * rng.randrange(1, 4)) + f" l{i}" for i in range(12)]
    passage = [f"shared passage line {i}" for i in range(11)]
    texts = {}
    for d in range(40):
        body = [rng.choice(pool) for _ in range(rng.randrange(1, 12))]
        if d % 4 == 0:
            a = rng.randrange(6)
            body[1:1] = passage[a:a + rng.randrange(2, 9)]
        texts[d] = "\n".join(body)
    texts[99] = texts[8]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in line_runs.delete_repeats(docs, min_words=9).collect()}
    left, gone = _brute(texts, 9)
    assert {d: r.n_removed for d, r in found.items()} == gone
    assert {d: r.text for d, r in found.items()} == left
    assert found[99].copied_from and found[99].text == ""


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (2, ""), (None, "a b\nc d"), (3, "a b\nc d"), (3, "a b\nc d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r.doc_id), r.n_lines, r.n_removed) for r in line_runs.delete_repeats(docs, min_words=4).collect())
    assert found == [("1", 0, 0), ("2", 1, 0), ("2", 1, 0), ("3", 2, 0), ("3", 2, 2), ("None", 2, 2)]
    assert line_runs.delete_repeats(docs.limit(0)).count() == 0
