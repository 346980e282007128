"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word shingles. Two documents
are linked when their fingerprints differ in at most ``radius`` bits; groups are the connected
components of these links.

Search: of ``radius + k`` bit blocks, at least ``k`` are equal in two linked fingerprints, so every
choice of ``k`` blocks names a shard in which both lie. Each shard is a BK-tree, whose children are
keyed by their Hamming distance to the parent, and a query follows only the edges within the radius.
A shard too large for one task is cut into pieces of bounded size: each piece's tree is sent to the
tasks that hold the queries of every later piece, so no link is lost. Tasks return one link per
fingerprint to its local group, never all pairs.

Lower-casing covers A-Z. Texts with fewer words than a shingle use the whole word sequence; empty and
null texts have fingerprint zero and are linked like any other. Null ids come last, repeated rows fall
into one group, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import LOWER, UPPER, WORD, first_row, identified, stored
from salesmart.llm.components import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
#: Fingerprints in one tree, and the (query, node) pairs looked at together.
PIECE = 1 << 14
PAIRS = 1 << 21

_LOWER = str.maketrans(UPPER, LOWER)
_WORD = re.compile(WORD)


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text."""
    found = _WORD.findall((text or "").translate(_LOWER))
    if not found:
        return 0
    digest, total, n = xxhash.xxh64_digest, np.zeros(64, np.int64), max(1, len(found) - words + 1)
    for start in range(0, n, 1 << 16):
        codes = b"".join([digest(" ".join(found[i:i + words]), 42) for i in range(start, min(n, start + (1 << 16)))])
        total += np.unpackbits(np.frombuffer(codes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def fingerprint(col, words: int = SHINGLE_WORDS):
    """Column of fingerprints, as signed 64-bit integers."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return of(col)


class Forest:
    """BK-trees of many shards at once, as arrays: nodes in breadth-first order, children of a node together."""

    def __init__(self, shard: np.ndarray, codes: np.ndarray):
        order = np.argsort(shard, kind="stable")
        group, rows = shard[order], order
        self.codes, self.nodes, edges = codes, [], []
        self.roots, base = None, 0
        while len(rows):
            head = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            of = np.cumsum(np.r_[False, group[1:] != group[:-1]])
            if self.roots is None:
                self.roots = (group[head], np.arange(len(head)))
            else:
                edges.append(group[head])
            self.nodes.append(rows[head])
            rest = np.ones(len(rows), bool)
            rest[head] = False
            parent = of[rest]
            apart = np.bitwise_count(codes[rows[rest]] ^ codes[rows[head][parent]]).astype(np.int64)
            key = (base + parent) * 65 + apart
            order = np.argsort(key, kind="stable")
            group, rows, base = key[order], rows[rest][order], base + len(head)
        self.nodes = np.concatenate(self.nodes) if self.nodes else np.zeros(0, np.int64)
        #: (parent * 65 + distance) of every node that is no root, ascending.
        self.edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)

    def near(self, shard: np.ndarray, codes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, tree row) within the radius, in blocks of bounded size."""
        names, starts = self.roots if self.roots is not None else (np.zeros(0, np.int64),) * 2
        if not len(names):
            return
        at = np.minimum(np.searchsorted(names, shard), len(names) - 1)
        query = np.flatnonzero(names[at] == shard)
        todo = [(query, starts[at[query]])]
        first = len(names)
        while todo:
            query, node = todo.pop()
            if len(query) > PAIRS:
                half = len(query) // 2
                todo += [(query[half:], node[half:]), (query[:half], node[:half])]
                continue
            apart = np.bitwise_count(codes[query] ^ self.codes[self.nodes[node]]).astype(np.int64)
            hit = apart <= radius
            yield query[hit], self.nodes[node[hit]]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(apart + radius, 64), "right")
            width = high - low
            for part in np.array_split(np.arange(len(query)), width.sum() // PAIRS + 1):
                w = width[part]
                if total := int(w.sum()):
                    child = np.arange(total) - np.repeat(np.cumsum(w) - w, w) + np.repeat(low[part], w)
                    todo.append((np.repeat(query[part], w), first + child))


def join_groups(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the groups of a[i] and b[i] in ``parent``, where each entry names its group's smallest index."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (up := parent[parent] != parent).any():
            parent[up] = parent[parent[up]]


def _linker(radius: int):
    """Links within a task's shards; a row is part of the tree, a query to it, or both (``role`` 1, 2, 3)."""

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        codes, shard, role = frame["code"].to_numpy().view(np.uint64), frame["cell"].to_numpy(), frame["role"].to_numpy()
        tree, ask = np.flatnonzero(role & 1), np.flatnonzero(role & 2)
        forest, parent = Forest(shard[tree], codes[tree]), np.arange(len(codes))
        for query, row in forest.near(shard[ask], codes[ask], radius):
            join_groups(parent, ask[query], tree[row])
        moved = np.flatnonzero(parent != np.arange(len(parent)))
        return pd.DataFrame({"a": codes[moved].view(np.int64), "b": codes[parent[moved]].view(np.int64)})

    return link


def blocks(n: int, radius: int, per_shard: int = 4096) -> list[list[tuple[int, int]]]:
    """Choices of bit ranges (shift, width) so that ``n`` random codes leave about ``per_shard`` to a shard."""
    k = 1
    while k < radius and n / 2 ** (64 * k / (radius + k)) > per_shard:
        k += 1
    cuts = [round(64 * i / (radius + k)) for i in range(radius + k + 1)]
    return [list(x) for x in combinations([(a, b - a) for a, b in zip(cuts, cuts[1:])], k)]


def near_links(codes: DataFrame, radius: int = RADIUS, piece: int = PIECE) -> DataFrame:
    """``a, b``: links that connect exactly the distinct ``code`` values reachable from each other."""
    spark, n = codes.sparkSession, codes.count()

    def key(which: int, ranges: list[tuple[int, int]]):
        parts = [F.shiftrightunsigned("code", shift).bitwiseAND(F.lit((1 << width) - 1)) for shift, width in ranges]
        return F.xxhash64(F.lit(which), *parts)

    shards = codes.select("code", F.explode(F.array(*[key(i, x) for i, x in enumerate(blocks(n, radius))])).alias("shard"))
    sizes = shards.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1")
    dealt = shards.join(sizes, "shard").withColumn("pieces", F.ceil(F.col("n") / piece).cast("int"))
    dealt = dealt.withColumn("mine", F.pmod(F.xxhash64("code", F.lit(7)), F.col("pieces")).cast("int"))
    # The tree of piece i meets the queries of every piece j >= i.
    cell = lambda i, j, role: F.struct(F.xxhash64("shard", i, j).alias("cell"), F.lit(role).alias("role"))
    own = F.array(cell(F.col("mine"), F.col("mine"), 3))
    as_tree = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda j: F.when(j > F.col("mine"), cell(F.col("mine"), j, 1)))
    as_query = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda i: F.when(i < F.col("mine"), cell(i, F.col("mine"), 2)))
    cells = F.when(F.col("pieces") == 1, own).otherwise(F.filter(F.concat(own, as_tree, as_query), lambda x: x.isNotNull()))
    placed = dealt.select("code", F.explode(cells).alias("x")).select("code", "x.cell", "x.role")
    # Many small cells share a task's call; a call holds about one full cell's rows.
    rows = n * len(blocks(n, radius))
    calls = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // piece + 1)
    placed = placed.withColumn("call", F.pmod("cell", F.lit(calls)))
    return placed.groupBy("call").applyInPandas(_linker(radius), "a long, b long").distinct()


def _grouped(rows: DataFrame, radius: int) -> DataFrame:
    """From ``row_id, id, code``: ``code, first``, the first row of the group that the code belongs to."""
    codes = stored(rows.groupBy("code").agg(F.min(first_row("id")).alias("first")), "fingerprints")
    groups = connected_components(near_links(codes.select("code"), radius))
    tagged = codes.join(groups, codes.code == groups.node, "left").select(
        "code", "first", F.coalesce("root", "code").alias("root"))
    firsts = tagged.groupBy("root").agg(F.min("first").alias("first"))
    return tagged.drop("first").join(firsts, "root").select("code", "first")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                radius: int = RADIUS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (hex) and ``component_id``, the smallest id of its group."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("id"),
                              fingerprint(F.col(text_col), words).alias("code")), "simhash")
    return rows.join(_grouped(rows, radius), "code").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                     radius: int = RADIUS) -> DataFrame:
    """The documents with all their columns, the first of each group."""
    rows = identified(docs, "documents")
    coded = stored(rows.select("row_id", F.col("row")[id_col].alias("id"),
                               fingerprint(F.col("row")[text_col], words).alias("code")), "simhash")
    kept = _grouped(coded, radius).select("first.row_id").distinct()
    return rows.join(kept, "row_id", "left_semi").select("row.*")


def near_duplicates(spark, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents of a folder."""
    return near_groups(spark.read.parquet(f"{folder}/documents.parquet"))
