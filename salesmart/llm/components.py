"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every end of the links ``a, b``: root is the smallest node that can be reached.

    Every node hooks to the smallest of its neighbours, pointers are doubled until they end at a root,
    and the links between roots form the next, much smaller graph. A node with very many links is
    folded before the shuffle, and the joins on it are plain equi-joins that Spark can split."""
    live = stored(links.where("a <> b").select("a", "b"), "links")
    nodes = None
    while True:
        both = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("root")), "hooks")
        while True:
            above = up.select(F.col("node").alias("root"), F.col("root").alias("top"))
            jumped = stored(up.join(above, "root").select("node", F.col("top").alias("root"),
                                                          (F.col("top") != F.col("root")).alias("moved")), "hooks")
            up = jumped.select("node", "root")
            if jumped.where("moved").isEmpty():
                break
        if nodes is None:
            nodes = up
        else:
            over = up.select(F.col("node").alias("root"), F.col("root").alias("top"))
            nodes = nodes.join(over, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
        ends = {c: up.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab"}
        live = stored(live.join(ends["a"], "a").join(ends["b"], "b").where("a_root <> b_root").select(
            F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(), "links")
        if live.isEmpty():
            return nodes
