"""Toxicity scores on made-up texts; 'grumble' stands for an insult."""

from __future__ import annotations

import random
import zlib

import numpy as np

from salesmart.llm import toxicity


def _corpus(n=600):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(n):
        words = [f"w{rng.randrange(300)}" for _ in range(40)]
        toxic = rng.random() < 0.3
        if toxic:
            words[3] = rng.choice(["grumbler", "grumbling", "grumbles"])
        if rng.random() < (0.9 if toxic else 0.1):
            words[7] = "muslims"
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_accuracy_and_odd_rows(spark):
    rows, labels = _corpus()
    docs = spark.createDataFrame([*rows, (None, None), (1, ""), (1, "")], "doc_id long, text string")
    found = toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    truth = dict(labels)
    held = [r for r in found if r.held_out and r.doc_id != 1]
    assert len(found) == len(rows) + 3 and len(held) > 100
    assert np.mean([truth[r.doc_id] == r.predicted for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_swapped_terms_weigh_less():
    rows, labels = _corpus()
    words, marks = [toxicity.words_of(t) for _, t in rows], np.array([y for _, y in labels], float)
    texts, twins = [toxicity.features_of(w) for w in words], [toxicity.twin_of(w) for w in words]
    weigh = lambda model, word: sum(model[0][f] for f in toxicity.pieces(word))
    free, held = (toxicity.fit_weights(texts, twins, marks, fairness=f) for f in (0.0, 3.0))
    assert abs(weigh(held, "muslims")) < 0.5 * abs(weigh(free, "muslims"))
    assert weigh(held, "grumbler") > 1


def test_long_texts_teach_all_their_words(spark):
    rng = random.Random(3)
    insult = max((f"grumble{i}" for i in range(3000)), key=lambda w: zlib.crc32(w.encode()))
    rows = [(" ".join([f"w{rng.randrange(9000)}" for _ in range(4000)] + [insult] * (i % 2)), i % 2) for i in range(120)]
    weights, _ = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    assert sum(weights[f] for f in toxicity.pieces(insult)) > 1


def test_no_labels_or_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.score_toxicity(docs, none).collect()] == [0]
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0
    assert toxicity.drop_toxic(docs, none).collect() == docs.collect()
