"""Language-model scores on made-up texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from salesmart.llm import suffix_tree_lm as lm


def _texts(n):
    rng = random.Random(5)
    vocab = ["".join(rng.choice("abcdeo") for _ in range(rng.randrange(2, 7))) for _ in range(60)]
    return [(i, " ".join(rng.choice(vocab) for _ in range(rng.randrange(60)))) for i in range(n)]


def test_scores_and_baseline(spark):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    new = next(i for i in range(901, 999) if held(i))
    rows = [*_texts(400), (900, None), (new, "NEVER seen"), (new, "NEVER seen"), (None, "long " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = lm.score_texts(docs).collect()
    assert len(found) == len(rows)
    words = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for i, t in rows if not held(i) for w in words(t))
    total = sum(counts.values())
    base = lambda t: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words(t))
    want = sorted((str(i), held(i), len(words(t)), sum(w in counts for w in words(t)), total, round(base(t), 4)) for i, t in rows)
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == want
    unseen = next(r.score for r in found if r.doc_id == new)
    usual = np.mean([r.score / max(len(t or ""), 1) for r in found for i, t in rows if t and i is not None and r.doc_id == i < 400])
    assert unseen / len("NEVER seen") < usual < 0
    assert lm.score_texts(docs.limit(0)).count() == 0


def test_texts_are_spelled_and_counted_together_as_one_by_one(monkeypatch):
    # Made-up texts: white space of all kinds, characters that only look like it, and none at all.
    texts = [None, "", " \t\n", "One  TWO\r\n\x0bthree\x0c", "a\x1cb\u00a0c \x00 \u00c4\u00d6", "one", " one two ", "x" * 90 + " one", ""]
    plain = [lm.words_of(t) for t in texts]
    monkeypatch.setattr(lm, "SLICE_BYTES", 20)
    pieces = lm._pieces(pa.array(["not read", *texts], pa.string())[1:])
    assert len(pieces) > 2 and sum(map(len, pieces)) == len(texts)
    found = []
    for piece in pieces:
        spelling, ends = lm.spelled_all(piece)
        found += [spelling[start:end].tobytes() for start, end in zip([0, *ends], ends)]
    assert found == [lm.spelled(words) for words in plain]
    training = [i % 3 > 0 for i in range(len(texts))]
    counts = {True: Counter(), False: Counter()}
    for kind, words in zip(training, plain):
        counts[kind].update(words)
    batches = list(lm._count_words(iter([pa.record_batch({"text": pa.array(texts, pa.string()), "training": training})])))
    assert [dict(zip(*b.to_pydict().values())) for b in batches] == [dict(counts[True]), dict.fromkeys(counts[False], 0)]


def _slow_score(model, text):
    state, total = 0, 0.0
    for _ in range(lm.DEPTH):
        state = model.after[state, model.symbol[10]]
    for byte in text:
        total += float(model.chance[state, model.symbol[byte]])
        state = model.after[state, model.symbol[byte]]
    return total


def test_parts_of_a_text_score_as_the_whole(spark):
    texts = [t for _, t in _texts(300)]
    model = lm.fit(spark.createDataFrame([(t,) for t in texts], "text string"), least_share=0.001)
    spelled = [lm.spelled(lm.words_of(t)) for t in [*texts[:20], "", " ".join(texts)]]
    assert np.allclose(lm.score(model, spelled), [_slow_score(model, t) for t in spelled])
    # In every state the chances of all bytes sum to one.
    seen = model.after.shape[1] - 2
    chances = 10.0 ** model.chance
    assert np.allclose(chances[:, :seen].sum(1) + (256 - seen) * chances[:, seen], 1, atol=1e-4)


def _plain_tree(texts, least_share):
    """Distributions of all common contexts by plain counting, and which of them are kept."""
    after = {}
    for text in texts:
        padded = b"\n" * lm.DEPTH + text
        for i in range(lm.DEPTH, len(padded)):
            for depth in range(lm.DEPTH + 1):
                after.setdefault(padded[i - depth:i], Counter())[padded[i]] += 1
    total, tree = after[b""].total(), {}
    for context in sorted(after, key=len):
        n = after[context]
        if n.total() >= least_share * total:
            shorter = tree[context[1:]][0] if context else [1 / 256] * 256
            rest = lm.DISCOUNT * len(n) / n.total()
            chance = [rest * shorter[b] + (n[b] - lm.DISCOUNT * (b in n)) / n.total() for b in range(256)]
            seen = after[b""]
            apart = sum(chance[b] * math.log(chance[b] / shorter[b]) for b in seen)
            tree[context] = (chance, not context or apart >= lm.LEAST_DIVERGENCE)
    return tree


def test_the_tree_and_contexts_inside_words_match_plain_counting(spark):
    texts = [t + " ordinarily extraordinary ordinance" * (i % 3) for i, t in _texts(60)]
    spelled = [lm.spelled(lm.words_of(t)) for t in texts]
    model = lm.fit(spark.createDataFrame([(t,) for t in texts], "text string"), least_share=0.002)
    tree = _plain_tree(spelled, 0.002)

    def chance(before, byte):
        kept = next(before[i:] for i in range(len(before) + 1) if tree.get(before[i:], (0, False))[1])
        return tree[kept][0][byte]

    for text in spelled[:12]:
        padded = b"\n" * lm.DEPTH + text
        want = sum(math.log10(chance(padded[i - lm.DEPTH:i], padded[i])) for i in range(lm.DEPTH, len(padded)))
        assert abs(lm.score(model, [text])[0] - want) < 1e-3 * max(1, abs(want))

    words = Counter(w for t in texts for w in lm.words_of(t))
    words[b"ordinals"] = 0
    prefixes = {}
    for word, n in words.items():
        s = b" " + word + b" "
        for i in range(lm.DEPTH + 1, len(s)):
            if n:
                prefixes.setdefault(s[:i], Counter())[s[i]] += n
    gains = {}
    for word in words:
        s = b" " + word + b" "
        for i in range(lm.DEPTH + 1, len(s)):
            n, base = prefixes.get(s[:i], Counter()), lambda b: chance(s[i - lm.DEPTH:i], b)
            if n.total() >= lm.LEAST_SEEN:
                mixed = lambda b: lm.DISCOUNT * len(n) / n.total() * base(b) + (n[b] - lm.DISCOUNT * (b in n)) / n.total()
                if sum(mixed(b) * math.log(mixed(b) / base(b)) for b in n) >= lm.LEAST_DIVERGENCE:
                    gains[word] = gains.get(word, 0) + math.log10(mixed(s[i]) / base(s[i]))
    found = lm.word_gains(spark.createDataFrame([(bytearray(w), n) for w, n in words.items()], "word binary, n long"), spark.sparkContext.broadcast(model))
    found = {bytes(r.word): r.gain for r in found.collect()}
    assert set(found) == set(gains) and b"ordinals" in gains and all(abs(found[w] - gains[w]) < 1e-3 for w in gains)


def test_more_text_gives_more_contexts_and_better_scores(spark):
    pick = random.Random(1)
    vocab = ["".join(pick.choice("abcdefgh") for _ in range(pick.randrange(6, 12))) for _ in range(900)]
    texts = [(i, " ".join(pick.choice(vocab) for _ in range(30))) for i in range(900)]
    held = [i for i, _ in texts if zlib.crc32(str(i).encode()) % 10 == 0]
    scores = []
    for share in (9, 3, 1):
        docs = [(i, t) for i, t in texts if i in held or i % share == 0]
        found = lm.score_texts(spark.createDataFrame(docs, "doc_id long, text string")).where("held_out")
        scores.append(found.groupBy().sum("score").first()[0])
    assert scores[0] < scores[1] < scores[2]
