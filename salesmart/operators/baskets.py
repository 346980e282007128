"""Products bought together: pairs of products sharing a basket (one customer on one day)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import marts
from salesmart.session import materialize


def basket_items(orders: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_date, product_id) of completed rows with all three set."""
    return (marts.completed(orders)
            .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
            .select("customer_id", "order_date", "product_id").distinct())


def _pair_counter(low: int, high: int, few: pa.Table, lists: pa.Table, min_baskets: int) -> Iterator[pa.Table]:
    """Pairs between the products of two chunks, in tables ``product_a, product_b, baskets``.

    ``lists`` has the numbers of each product's large baskets, ``few`` the counts from all other baskets. Counts
    are held for 1024 products of one chunk at a time."""
    lists = lists.sort_by("product_id").combine_chunks()
    names, chunk = lists["product_id"].combine_chunks(), lists["chunk"].to_numpy()
    listed = lists["baskets"].combine_chunks()
    product = np.repeat(np.arange(len(names)), np.diff(listed.offsets.to_numpy()))
    in_order = np.argsort(listed.flatten().to_numpy(), kind="stable")
    basket, product = listed.flatten().to_numpy()[in_order], product[in_order]
    left, right = np.flatnonzero(chunk == low), np.flatnonzero(chunk == high)
    row, column = np.full(len(names), -1), np.full(len(names), -1)
    row[left], column[right] = np.arange(len(left)), np.arange(len(right))

    of_right = column[product] >= 0
    starts = np.unique(basket[of_right], return_index=True)
    columns = dict(zip(starts[0].tolist(), np.split(column[product[of_right]], starts[1][1:])))

    a, b = (pc.fill_null(pc.index_in(few[c], value_set=names), -1).to_numpy() for c in ("product_a", "product_b"))
    counts = few["baskets"].to_numpy()
    alone = (a < 0) | (b < 0)
    yield few.filter(pa.array(alone & (counts >= min_baskets))).select(["product_a", "product_b", "baskets"])
    a, b, counts = a[~alone], b[~alone], counts[~alone]
    # Names are in order, so a < b holds in both numberings; the chunk of a may be either one.
    turned = (row[a] < 0) | (column[b] < 0)
    a, b = np.where(turned, b, a), np.where(turned, a, b)

    for first in range(0, len(left), 1024):
        size = min(1024, len(left) - first)
        together = np.zeros((size, len(right)), np.int32)
        inside = (row[a] >= first) & (row[a] < first + size)
        together[row[a[inside]] - first, column[b[inside]]] = counts[inside]
        own = (row[product] >= first) & (row[product] < first + size)
        numbers, cuts = np.unique(basket[own], return_index=True)
        for number, rows in zip(numbers.tolist(), np.split(row[product[own]] - first, cuts[1:])):
            if number in columns:
                together[rows[:, None], columns[number]] += 1
        x, y = np.nonzero(together >= min_baskets)
        found, x, y = together[x, y], left[x + first], right[y]
        if low == high:
            once = x < y
            found, x, y = found[once], x[once], y[once]
        yield pa.table({"product_a": names.take(pa.array(np.minimum(x, y))), "product_b": names.take(pa.array(np.maximum(x, y))),
                        "baskets": found.astype(np.int64)})


def co_purchased_products(orders: DataFrame, min_baskets: int = 3, chunk_size: int = 16384, small: int = 32) -> DataFrame:
    """Unordered product pairs (product_a < product_b) found together in at least ``min_baskets``
    baskets, with the number of such baskets.

    A pair can only reach the threshold if each of its products does, so items are first pruned
    to products present in ``min_baskets`` baskets or more. Baskets of up to ``small`` products are
    written out as pairs. A reseller's basket of thousands of products has millions of pairs, nearly
    all of them too rare to be returned, so these are never rows: products are dealt into chunks of about
    ``chunk_size``, and each task counts the pairs between two chunks in place, over the large baskets
    that their products are in."""
    items = basket_items(orders)
    frequent = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("__b")).where(F.col("__b") >= min_baskets)
    baskets = materialize(items.join(frequent.select("product_id"), "product_id", "left_semi")
                          .groupBy("customer_id", "order_date").agg(F.collect_list("product_id").alias("products"))
                          .where(F.size("products") > 1).select("products"))
    pairs = (baskets.where(F.size("products") <= small).select("products", F.posexplode("products").alias("at", "x"))
             .select("x", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("y")))
    few = materialize(pairs.groupBy(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b"))
                      .agg(F.count(F.lit(1)).alias("baskets")))
    lists = materialize(baskets.where(F.size("products") > small).withColumn("basket", F.monotonically_increasing_id())
                        .select("basket", F.explode("products").alias("product_id"))
                        .groupBy("product_id").agg(F.collect_list("basket").alias("baskets")))
    listed = lists.count()
    if not listed:
        return few.where(F.col("baskets") >= min_baskets)
    # A task also reads the small baskets' counts for its pairs, about a million at most.
    chunks = math.ceil(max(listed / chunk_size, math.sqrt(few.count() / 500_000)))
    chunk_of = lambda name: F.pmod(F.xxhash64(name), F.lit(chunks)).cast("int")
    dealt = (lists.withColumn("chunk", chunk_of("product_id"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
             .select(F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "product_id", "chunk", "baskets"))
    rest = few.select(F.least(chunk_of("product_a"), chunk_of("product_b")).alias("low"),
                      F.greatest(chunk_of("product_a"), chunk_of("product_b")).alias("high"), "product_a", "product_b", "baskets")
    schema = few.schema

    def count(key: tuple[pa.Scalar, ...], rest: pa.Table, dealt: pa.Table) -> pa.Table:
        low, high = (k.as_py() for k in key)
        return pa.concat_tables(_pair_counter(low, high, rest, dealt, min_baskets))

    return rest.groupBy("low", "high").cogroup(dealt.groupBy("low", "high")).applyInArrow(count, schema)


# Reference SQL (DuckDB dialect) stating what the pair counts are.
CO_PURCHASED_PRODUCTS_SQL = """
WITH i AS (SELECT DISTINCT customer_id, order_date, product_id FROM purchases
           WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS baskets
FROM i a JOIN i b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""
