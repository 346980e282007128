"""Hard negatives: rows of other labels that score close to, but clearly below, an anchor's positives.

An anchor's positives are the rows of its own label with the highest inner products. The negatives of a
positive are the highest-scoring rows of other labels whose score lies in a window, two shares of the
positive's score. Ties go to the smaller id; a positive with a negative score has an empty window.

Anchors are dealt into blocks, and each block is joined to a spanning tree with short edges. Scores of
neighbours in the tree differ by at most the length of their edge times the length of the candidate. So a
task scores all candidates of a part for the root, and for every other anchor it takes the bounds of its
parent, widened by the edge, and scores only candidates whose bounds reach a window and may be among the
first rows there. Where anchors lie close together, few are scored; the result is exact in any case.

Labels that are null take part in nothing; :mod:`salesmart.llm.vectors` tells which other rows don't.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored
from salesmart.llm.vectors import exact_type, first_rows, integer_vectors, matrix, part_count, part_of

PART_ROWS = 20_000
ANCHOR_ROWS = 500
#: Bounds of a score window, in percent of the positive's score.
WINDOW = (30, 90)


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A tree of shortest edges: the points in the order in which they join it, each with the point it is
    joined to (the root: -1) and the length of that edge."""
    n = len(points)
    order, parent, edge = np.zeros(n, int), np.full(n, -1), np.full(n, np.inf)
    waiting = np.ones(n, bool)
    for i in range(n):
        new = order[i] = int(np.where(waiting, edge, np.inf).argmin()) if i else 0
        waiting[new] = False
        away = np.linalg.norm(points - points[new], axis=1)
        nearer = waiting & (away < edge)
        edge[nearer], parent[nearer] = away[nearer], new
    edge[0] = 0
    return order, parent, edge


def bounded_scores(anchors: np.ndarray, candidates: np.ndarray,
                   wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the candidates that ``wanted(anchor, low, high)`` picks by the bounds of their scores,
    and these scores."""
    kind = exact_type(anchors, candidates)
    anchors, candidates = anchors.astype(kind), candidates.astype(kind)
    lengths = np.linalg.norm(candidates.astype(float), axis=1)
    order, parent, edge = spanning_tree(anchors.astype(float))
    children = np.bincount(parent[parent >= 0], minlength=len(anchors))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for anchor in order.tolist():
        above = int(parent[anchor])
        if above < 0:
            low = high = (candidates @ anchors[anchor]).astype(float)
        else:
            # One more covers what floating point may lose.
            reach = edge[anchor] * lengths * (1 + 1e-9) + 1
            low, high = bounds[above][0] - reach, bounds[above][1] + reach
            children[above] -= 1
            if not children[above]:
                del bounds[above]
        picked = np.flatnonzero(wanted(anchor, low, high))
        scores = candidates[picked] @ anchors[anchor]
        if children[anchor]:
            low, high = low.copy(), high.copy()
            low[picked] = high[picked] = scores
            bounds[anchor] = (low, high)
        yield anchor, picked, scores.astype(np.int64)


def _reach(low: np.ndarray, sure: np.ndarray, k: int) -> float:
    """A score that at least k of the ``sure`` candidates have."""
    known = low[sure]
    return np.partition(known, -k)[-k] if len(known) >= k else -np.inf


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    near = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _result(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(names, zip(*rows) if rows else [[] for _ in names])})


POSITIVES = ("anchor_id", "positive_id", "positive_score")
NEGATIVES = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")


def _labels(table: pa.Table) -> np.ndarray:
    return np.array(table["label"].to_pylist(), dtype=object)


def _positive_finder(k: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not anchors.num_rows or not rows.num_rows:
            return _result([], POSITIVES)
        names, own, ids, labels = anchors["id"].to_numpy(), _labels(anchors), rows["id"].to_numpy(), _labels(rows)

        def wanted(anchor, low, high):
            alike = (labels == own[anchor]) & (ids != names[anchor])
            return alike & (high >= _reach(low, alike, k))

        found = []
        for anchor, picked, scores in bounded_scores(matrix(anchors), matrix(rows), wanted):
            found += [(int(names[anchor]), int(ids[picked[i]]), int(scores[i])) for i in _first(ids[picked], scores, k)]
        return _result(found, POSITIVES)
    return run


def _negative_finder(k: int, window: tuple[int, int]):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not anchors.num_rows or not rows.num_rows:
            return _result([], NEGATIVES)
        names, own, ids, labels = anchors["id"].to_numpy(), _labels(anchors), rows["id"].to_numpy(), _labels(rows)
        # Whole scores inside a window: from the lower share rounded up to the upper share rounded down.
        windows = [[(p["positive_id"], p["positive_score"], -(-window[0] * p["positive_score"] // 100),
                     window[1] * p["positive_score"] // 100) for p in found] for found in anchors["positives"].to_pylist()]

        def wanted(anchor, low, high):
            others, picked = labels != own[anchor], np.zeros(len(ids), bool)
            for _, _, least, most in windows[anchor]:
                inside = others & (low >= least) & (high <= most)
                picked |= others & (low <= most) & (high >= max(least, _reach(low, inside, k)))
            return picked

        found = []
        for anchor, picked, scores in bounded_scores(matrix(anchors), matrix(rows), wanted):
            for positive, score, least, most in windows[anchor]:
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                best = inside[_first(ids[picked[inside]], scores[inside], k)]
                found += [(int(names[anchor]), positive, score, int(ids[picked[i]]), int(scores[i])) for i in best]
        return _result(found, NEGATIVES)
    return run


def _schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} long" for name in names)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
         window: tuple[int, int] = WINDOW) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Both tables have
    ``id, vector, label`` as :func:`integer_vectors` makes them."""
    parts, blocks = part_count(vectors, PART_ROWS), part_count(anchors, ANCHOR_ROWS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = vectors.withColumn("part", part_of("id", parts, 1)).withColumn("block", every(blocks)).groupBy("part", "block")
    # The aliases tell Spark the columns of anchors from those of rows.
    dealt = (anchors.select(*[F.col(c).alias(c) for c in ("id", "vector", "label")], part_of("id", blocks, 2).alias("block"))
             .withColumn("part", every(parts)))

    found = dealt.groupBy("part", "block").cogroup(rows).applyInArrow(_positive_finder(positives), _schema(POSITIVES))
    best = stored(first_rows(found, ["anchor_id"], "positive_score", "positive_id", positives), "positives")
    own = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    sent = dealt.join(own, "id").groupBy("part", "block")
    met = sent.cogroup(rows).applyInArrow(_negative_finder(negatives, window), _schema(NEGATIVES))
    ranked = first_rows(met, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_embeddings(embeddings: DataFrame) -> DataFrame:
    """The hard negatives of every hundredth row of ``vec_id, embedding, label``."""
    vectors = integer_vectors(embeddings, "vec_id", "embedding", 256, "label")
    return mine(vectors, vectors.where("id % 100 = 0"))
