"""Toxicity scores from a counterfactually regularised classifier.

A logistic model reads which words and word pieces a text contains. For every labelled text that names
an identity group, a twin is made in which each identity term is swapped for another of its set;
besides the usual loss, the fit pays for every difference between a text's score and its twin's. So a
mention of a group that happens to go with toxic labels does not by itself raise a score.

The fit uses all words of at most ``FIT_ROWS`` labelled texts (the smallest hashes of id and text) and runs
in one task. Scoring covers every whole
text. Repeated words count once. Null and empty texts score the model's bias. Rows without a label are
not learned from. Without labels of both kinds every score is the share of toxic labels (0 for none).
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import text_of

FIT_ROWS = 12_000
#: Hashed features, and the lengths of word beginnings among them.
BITS = 18
STEMS = (3, 4, 5, 6)
#: A feature is used if it occurs in so many texts of the fit and depends on the label this clearly.
LEAST_TEXTS = 4
LEAST_RATIO = 20.0
THRESHOLD = 0.3

#: Terms that name groups of people; terms of one line may stand for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind"),
    ("femmes", "hommes"), ("chrétiens", "musulmans", "juifs"),
    ("frauen", "männer"), ("christen", "muslime", "juden"),
    ("mujeres", "hombres"), ("cristianos", "musulmanes", "judíos"),
)
_TWIN = {a: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, a in enumerate(line)}
_WORDS = re.compile(r"\w+")


def pieces(word: str, bits: int = BITS) -> list[int]:
    """Hashed features of a word: itself and its beginnings, which endings leave unchanged."""
    mask = (1 << bits) - 1
    return [zlib.crc32(p.encode()) & mask for p in (f"={word}", *(f"<{word[:n]}" for n in STEMS if len(word) > n))]


def words_of(text: str | None) -> set[str]:
    return set(_WORDS.findall((text or "").lower()))


def features_of(words: Iterable[str]) -> np.ndarray:
    """The distinct features of some words."""
    found = {f for w in words for f in pieces(w)}
    return np.sort(np.fromiter(found, np.int32, len(found)))


def twin_of(words: set[str]) -> np.ndarray | None:
    """Features after every identity term was swapped; None if there is none."""
    return None if words.isdisjoint(_TWIN) else features_of({_TWIN.get(w, w) for w in words})


def _pairs(rows: list[np.ndarray], used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The (row, feature) pairs of the used features."""
    rows = [r if used is None else r[used[r]] for r in rows]
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.repeat(np.arange(len(rows), dtype=np.int32), lengths), np.concatenate([np.zeros(0, np.int32), *rows])


def telling(row: np.ndarray, col: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Which features occur in at least ``LEAST_TEXTS`` texts and depend on the label (likelihood ratio test)."""
    n, size = len(labels), 1 << BITS
    seen, toxic = np.bincount(col, minlength=size), np.bincount(col, labels[row], size)
    cells = [(toxic, seen * labels.mean()), (seen - toxic, seen * (1 - labels.mean())),
             (labels.sum() - toxic, (n - seen) * labels.mean()), (n - labels.sum() - seen + toxic, (n - seen) * (1 - labels.mean()))]
    ratio = 2 * sum(x * np.log(np.maximum(x, 1e-9) / np.maximum(expected, 1e-9)) for x, expected in cells)
    return (seen >= LEAST_TEXTS) & (ratio >= LEAST_RATIO)


def fit_weights(texts: list[np.ndarray], twins: list[np.ndarray | None], labels: np.ndarray, rounds: int = 300, ridge: float = 1e-4,
                fairness: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and bias; ``fairness`` weighs the squared score differences between texts and their twins."""
    n, size = len(labels), 1 << BITS
    prior = float(labels.mean()) if n else 0.0
    weights, bias = np.zeros(size), math.log((prior + 1e-9) / (1 - prior + 1e-9))
    if not 0 < prior < 1:
        return weights, bias
    used = telling(*_pairs(texts), labels)
    row, col = _pairs(texts, used)
    named = np.array([i for i, twin in enumerate(twins) if twin is not None], np.int64)
    twin_row, twin_col = _pairs([twins[i] for i in named], used)
    step, bias_step = np.full(size, 1e-8), 1e-8
    for _ in range(rounds):
        raw = np.bincount(row, weights[col], n)
        push = (1 / (1 + np.exp(-np.clip(raw + bias, -30, 30))) - labels) / n
        apart = fairness * (raw[named] - np.bincount(twin_row, weights[twin_col], len(named))) / n
        pull = push.copy()
        pull[named] += apart
        slope = np.bincount(col, pull[row], size) - np.bincount(twin_col, apart[twin_row], size) + ridge * weights
        step += slope ** 2
        bias_step += push.sum() ** 2
        weights -= 0.3 * slope / np.sqrt(step)
        bias -= 0.1 * push.sum() / math.sqrt(bias_step)
    return weights, bias


def fit(sample: DataFrame) -> tuple[np.ndarray, float]:
    """The model from ``text, toxic``, fitted in one task on a bounded sample."""

    @F.pandas_udf("own array<int>, twin array<int>")
    def features(texts: pd.Series) -> pd.DataFrame:
        rows = [words_of(t) for t in texts]
        return pd.DataFrame({"own": [features_of(w) for w in rows], "twin": [twin_of(w) for w in rows]})

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame[~pd.Series([own.tobytes() for own in frame["own"]], frame.index).duplicated()]  # copies teach once
        weights, bias = fit_weights(list(frame["own"]), list(frame["twin"]), frame["toxic"].to_numpy(np.float64))
        at = np.flatnonzero(np.abs(weights) > 1e-4)
        return pd.DataFrame({"feature": np.r_[at, -1], "weight": np.r_[weights[at], bias]})

    read = sample.select(F.col("toxic").cast("int").alias("toxic"), features("text").alias("x")).select("toxic", "x.*")
    found = read.groupBy().applyInPandas(run, "feature int, weight double").toPandas()
    weights, bias = np.zeros(1 << BITS, np.float32), -math.inf
    for feature, weight in zip(found["feature"], found["weight"]):
        if feature < 0:
            bias = weight
        else:
            weights[feature] = weight
    return weights, bias


def scorer(model: tuple[np.ndarray, float], spark):
    """Column function from text to score; the model has a fixed size and is broadcast."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias = shared.value
        known: dict[str, tuple[int, ...]] = {}

        def heavy(word: str) -> tuple[int, ...]:
            """The word's features that carry weight, mostly none."""
            if len(known) > 200_000:
                known.clear()
            known[word] = found = tuple(f for f in pieces(word) if weights[f])
            return found

        for texts in batches:
            raw = []
            for text in texts:
                found = {f for w in words_of(text) for f in (known[w] if w in known else heavy(w))}
                raw.append(bias + math.fsum(weights[f] for f in found))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(raw, float), -700, 700))))

    return score


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, folds: int, held: int,
                    most: int = FIT_ROWS) -> DataFrame:
    """``text, toxic`` of at most ``most`` labelled texts outside the held-out fold, repeated rows once.

    Of several labels for an id the larger counts. Only ids and hashes are joined to the labels; the rows
    drawn are few enough to broadcast, and theirs are the only texts that are shuffled."""
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic")).where("toxic is not null")
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).where(fold(F.col("id"), folds) != held)
    texts = texts.withColumn("draw", F.xxhash64("id", "text"))
    drawn = texts.select("id", "draw").distinct().join(marks, "id").orderBy("draw", "id").limit(most)
    return texts.join(F.broadcast(drawn), ["id", "draw"]).dropDuplicates(["id", "draw"]).select("text", "toxic")


def fold(id_col, folds: int):
    return F.pmod(F.crc32(id_col.cast("string").cast("binary")), F.lit(folds))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   folds: int = 4, held: int = 2, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: id, ``held_out``, ``score`` and ``predicted``."""
    score = scorer(fit(training_sample(docs, labels, id_col, text_col, folds, held)), docs.sparkSession)
    held_out = F.coalesce(fold(F.col(id_col), folds) == held, F.lit(False))
    scored = docs.select(F.col(id_col), held_out.alias("held_out"), score(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               folds: int = 4, held: int = 2, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    score = scorer(fit(training_sample(docs, labels, id_col, text_col, folds, held)), docs.sparkSession)
    packed = docs.select(F.struct("*").alias("row"))
    return packed.where(score(F.col("row")[text_col]) < threshold).select("row.*")


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Scores of all documents of a folder."""
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
