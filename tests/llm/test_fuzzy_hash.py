"""Fingerprints on made-up texts."""

from __future__ import annotations

import random
from hashlib import sha256

from salesmart.llm import fuzzy_hash


def _text(rng, n):
    return " ".join("".join(rng.choice("aeiourstnl") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_edit_distance_is_exact():
    def slow(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(1)
    for _ in range(500):
        a, b = ("".join(rng.choice("abcd") for _ in range(rng.randrange(65))) for _ in "ab")
        assert fuzzy_hash.edit_distance(a, b) == slow(a, b)


def test_likeness_follows_edits():
    rng = random.Random(2)
    for n in (60, 400, 9000):
        text, other = _text(rng, n), _text(rng, n)
        edited = text[:len(text) // 3] + " inserted words " + text[len(text) // 3:]
        mark = fuzzy_hash.fingerprint(text)
        assert len(mark.split(":")[1]) <= 64
        assert fuzzy_hash.likeness(mark, fuzzy_hash.fingerprint(edited)) > 0.8
        assert fuzzy_hash.likeness(mark, fuzzy_hash.fingerprint(other)) < 0.2


def test_long_repetitions_keep_a_signature():
    rng = random.Random(4)
    marks = []
    for n in range(40):
        passage = _text(rng, 3 + n) + "\n"
        text = passage * (60_000 // len(passage))
        edited = text[:len(text) * 3 // 4] + _text(rng, 3000)[:len(text) // 4]
        marks.append(fuzzy_hash.fingerprint(text))
        assert len(marks[-1].split(":")[1]) >= 8
        assert fuzzy_hash.likeness(marks[-1], fuzzy_hash.fingerprint(edited)) > 0.4
    assert max(fuzzy_hash.likeness(a, b) for i, a in enumerate(marks) for b in marks[:i]) < 0.5


def test_every_row_meets_its_next(spark):
    rng = random.Random(3)
    rows = [(i * 3, _text(rng, rng.randrange(120))) for i in range(60)] + [(500, None), (501, ""), (502, "é" * 40_000), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in fuzzy_hash.compare_edits(docs).collect()}
    assert len(found) == len(rows)
    for i, (doc, text) in enumerate(rows):
        text, after = text or "", rows[(i + 1) % len(rows)][1] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert found[doc].n_chars == len(text) and found[doc].edited_sha256 == sha256(edited.encode()).hexdigest()
        assert found[doc].fingerprint == fuzzy_hash.fingerprint(text)
        assert found[doc].near_next == fuzzy_hash.likeness(found[doc].fingerprint, fuzzy_hash.fingerprint(after))


def test_repeated_rows_one_row_and_no_rows(spark):
    schema = "doc_id long, text string"
    assert fuzzy_hash.compare_edits(spark.createDataFrame([(1, "a b")] * 5, schema)).count() == 5
    assert [r.near_next for r in fuzzy_hash.compare_edits(spark.createDataFrame([(1, "a b")], schema)).collect()] == [1.0]
    assert fuzzy_hash.compare_edits(spark.createDataFrame([], schema)).count() == 0
