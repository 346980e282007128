"""Exact search for the rows with the highest inner products, by branch and bound over ball trees.

All rows are dealt into shards of bounded size, each with a ball tree. No point of a ball scores higher
than the query's product with the centre plus the query's length times the radius. In each shard a query
opens balls in the order of these bounds and stops where none can beat its current k-th score.

The k-th scores are shared: queries meet the shards in waves, one shard first and then three times as many
as before, and start each wave with the k-th score of all waves so far. Queries travel in blocks, each to
another first shard, so every wave keeps all tasks busy.

Ties go to the smaller id, and rows with the query's own id are left out. See :mod:`salesmart.llm.vectors`
for rows that take no part. Empty tables give an empty result.
"""

from __future__ import annotations

import io
from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import stored
from salesmart.llm.vectors import exact_type, first_rows, integer_vectors, matrix, part_count, part_of

SHARD_ROWS = 20_000
QUERY_ROWS = 4_000
LEAF_ROWS = 64
FOUND = "query_id long, vec_id long, score long"


def build(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """A ball tree as arrays. Ball i has the balls 2i+1 and 2i+2 inside it and holds the points from
    ``starts[i]`` up to ``starts[i] + counts[i]``."""
    points, order = vectors.astype(float), np.argsort(ids, kind="stable")
    depth = max(0, int(np.ceil(np.log2(max(1, len(ids)) / LEAF_ROWS))))
    spans, centers, radii, least = [(0, len(ids))], [], [], []
    for i in range(2 ** (depth + 1) - 1):
        start, end = spans[i]
        own = points[order[start:end]]
        center = own.mean(axis=0)
        away = np.linalg.norm(own - center, axis=1)
        centers.append(center)
        radii.append(away.max())
        least.append(ids[order[start:end]].min())
        if i < 2 ** depth - 1:
            # Cut at the middle of the line from the outermost point to the one farthest from it.
            far = own[away.argmax()]
            line = own[np.linalg.norm(own - far, axis=1).argmax()] - far
            order[start:end] = order[start:end][np.argsort(own @ line, kind="stable")]
            middle = (start + end) // 2
            spans += [(start, middle), (middle, end)]
    starts, ends = np.array(spans).T
    return {"ids": ids[order], "vectors": vectors[order], "centers": np.array(centers), "radii": np.array(radii),
            "least": np.array(least), "starts": starts, "counts": ends - starts}


def upper_bounds(tree: dict[str, np.ndarray], queries: np.ndarray) -> np.ndarray:
    """For each query and ball the highest whole score that a point inside can have."""
    lengths = np.linalg.norm(queries, axis=1)[:, None]
    reach = np.linalg.norm(tree["centers"], axis=1) + tree["radii"]
    # The last term covers what floating point may lose.
    return np.floor(queries @ tree["centers"].T + lengths * tree["radii"] + 1e-6 + 1e-12 * lengths * reach)


def search(tree: dict[str, np.ndarray], query_id: int, query: np.ndarray, bounds: np.ndarray, k: int,
           known: tuple[int, int] | None = None) -> tuple[list[tuple[int, int]], int]:
    """The first k ``(score, -id)`` that come before ``known``, and how many points were scored."""
    best: list[tuple[int, int]] = []
    least, leaves, scored = tree["least"], len(bounds) // 2, 0
    worst = known or (-np.inf, 0)
    agenda = [(-bounds[0], least[0], 0)]
    while agenda and (-agenda[0][0], -agenda[0][1]) > worst:
        ball = heappop(agenda)[2]
        if ball < leaves:
            for inner in (2 * ball + 1, 2 * ball + 2):
                if (bounds[inner], -least[inner]) > worst:
                    heappush(agenda, (-bounds[inner], least[inner], inner))
            continue
        own = slice(tree["starts"][ball], tree["starts"][ball] + tree["counts"][ball])
        scores = tree["vectors"][own] @ query
        scored += len(scores)
        near = np.flatnonzero(scores >= worst[0])
        for score, vec_id in zip(scores[near].tolist(), tree["ids"][own][near].tolist()):
            item = (int(score), -vec_id)
            if vec_id == query_id or item <= worst:
                continue
            if len(best) < k:
                heappush(best, item)
            else:
                heappushpop(best, item)
            if len(best) == k:
                worst = max(worst, best[0])
    return best, scored


def _packed(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    file = io.BytesIO()
    np.savez(file, **build(table["id"].to_numpy(), matrix(table)))
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "tree": pa.array([file.getvalue()], pa.binary())})


def _searcher(k: int):
    def run(trees: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if trees.num_rows and asked.num_rows:
            with np.load(io.BytesIO(trees["tree"][0].as_py())) as file:
                tree = dict(file)
            queries = matrix(asked)
            kind = exact_type(tree["vectors"], queries)
            tree["vectors"], queries = tree["vectors"].astype(kind), queries.astype(kind)
            bounds = upper_bounds(tree, queries.astype(float))
            rows = zip(asked["id"].to_pylist(), queries, bounds, asked["last_score"].to_pylist(), asked["last_id"].to_pylist())
            for query_id, query, bound, score, last in rows:
                known = None if score is None else (score, -last)
                found += [(query_id, -item[1], item[0]) for item in search(tree, query_id, query, bound, k, known)[0]]
        columns = zip(*found) if found else ([], [], [])
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "vec_id", "score"), columns)})
    return run


def highest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the k rows of ``vectors`` with the highest
    inner products. Both have ``id, vector`` as :func:`integer_vectors` makes them."""
    shards, blocks = part_count(vectors, SHARD_ROWS), part_count(queries, QUERY_ROWS)
    trees = stored(vectors.select("id", "vector", part_of("id", shards, 1).alias("shard")).groupBy("shard")
                   .applyInArrow(_packed, "shard int, tree binary"), "ball_trees")
    asked = queries.select("id", "vector", part_of("id", blocks, 2).alias("block"))
    best = queries.sparkSession.createDataFrame([], FOUND + ", rank int")
    done, until = 0, 1
    while done < shards:
        wave = F.sequence(F.lit(done), F.lit(min(until, shards) - 1))
        last = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("last_score"),
                                                     F.col("vec_id").alias("last_id"))
        # In a wave each block meets the shards that follow its own number by so many places.
        sent = (asked.join(last, "id", "left").withColumn("step", F.explode(wave))
                .withColumn("shard", ((F.col("block") + F.col("step")) % shards).cast("int")))
        met = (trees.withColumn("step", F.explode(wave)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
               .where((F.col("block") + F.col("step")) % shards == F.col("shard")))
        found = (met.select("shard", "block", "tree").groupBy("shard", "block")
                 .cogroup(sent.drop("step").groupBy("shard", "block")).applyInArrow(_searcher(k), FOUND))
        best = stored(first_rows(found.unionByName(best.drop("rank")), ["query_id"], "score", "vec_id", k), "best_scores")
        done, until = until, 4 * until
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding the ten others with the highest inner products."""
    vectors = integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding", 1024)
    return highest_products(vectors, vectors.where("id % 100 = 0"), 10)
