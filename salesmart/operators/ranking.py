"""Exact ranks and order statistics without sending a whole group to one task.

A window ordered over a whole table or a whole group runs in a single task. These helpers get
the same exact answers in three distributed steps:

1. collapse rows to distinct values with their multiplicity (a map-side combined aggregate);
2. cut the value range into buckets at approximate quantiles of the distinct values, so every
   bucket — and every (group, bucket) cell, which is a subset of a bucket — holds at most about
   1/B of them; cumulative counts over the few buckets of a group give each bucket's offset;
3. finish inside each cell with an ordinary window, which now sees one small cell at a time.

The approximate quantiles only balance the work; the answers are exact whatever they return.
Only the B bucket bounds (a fixed-size list of numbers) are brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import join_on_groups
from salesmart.session import materialize

DEFAULT_BUCKETS = 512
_INF = float("inf")


def _bucket_splits(values: DataFrame, value: str, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    row = values.agg(F.percentile_approx(F.col(value).cast("double"), probs, 10 * buckets).alias("b")).first()
    bounds = [b for b in (row["b"] or []) if b is not None and b == b and abs(b) != _INF]
    inner = sorted(set(bounds)) or [0.0]
    return [-_INF, *inner, _INF]


def with_value_bucket(values: DataFrame, value: str, buckets: int = DEFAULT_BUCKETS, out: str = "bucket") -> DataFrame:
    """Add an integer bucket that is monotone in ``value`` (NaN sorts last, as in Spark)."""
    splits = _bucket_splits(values, value, buckets)
    tmp = f"__{value}_double"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    return (b.transform(values.withColumn(tmp, F.col(value).cast("double")))
            .withColumn(out, F.col(out).cast("int")).drop(tmp))


def count_strictly_below(df: DataFrame, value: str, out: str, above: bool = False,
                         buckets: int = DEFAULT_BUCKETS, checkpoint: bool = True) -> DataFrame:
    """Add ``out``: how many rows of ``df`` have a non-NULL value strictly below this row's value
    (strictly above with ``above=True``). Rows with a NULL value get NULL.

    The input is checkpointed first (unless the caller already did): its values are counted and
    then joined back, and a floating-point aggregate recomputed twice may differ in its last bits
    between the two."""
    if checkpoint:
        df = materialize(df)
    key = f"__{value}_key"
    keyed = df.withColumn(key, -F.col(value).cast("double") if above else F.col(value).cast("double"))
    counts = keyed.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    counts = with_value_bucket(counts, key, buckets, "__bucket")
    per_bucket = counts.groupBy("__bucket").agg(F.sum("__n").alias("__bn"))
    offsets = per_bucket.select(
        "__bucket",
        (F.sum("__bn").over(Window.orderBy("__bucket")) - F.col("__bn")).alias("__offset"))
    in_cell = Window.partitionBy("__bucket").orderBy(key)
    ranked = (counts.join(offsets, "__bucket")
              .select(key, (F.col("__offset") + F.sum("__n").over(in_cell) - F.col("__n")).alias(out)))
    return keyed.join(ranked, key, "left").drop(key)


def count_strictly_below_small_domain(df: DataFrame, value: str, out: str, above: bool = False) -> DataFrame:
    """:func:`count_strictly_below` for a value whose number of distinct values is small and
    bounded — days in a date range, or per-key counts (distinct counts summing to at most n
    number at most sqrt(2n)). The distinct values with their counts are ordered in one window
    and joined back, skipping the bucket bounds."""
    key = f"__{value}_key"
    keyed = df.withColumn(key, -F.col(value) if above else F.col(value))
    counts = keyed.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    ranked = counts.select(key, (F.sum("__n").over(Window.orderBy(key)) - F.col("__n")).alias(out))
    return keyed.join(ranked, key, "left").drop(key)


def values_at_ranks(values: DataFrame, groups: Sequence[str], value: str, targets: DataFrame,
                    buckets: int = DEFAULT_BUCKETS, weight: str | None = None, counted: bool = False) -> DataFrame:
    """The value at given 1-based ranks of each group's ascending order.

    ``values`` holds ``groups`` and a non-NULL ``value`` per row (repeats count), or per distinct
    value with its multiplicity in ``weight``; the value must be computed the same way each time
    it is read (a row expression, not a floating-point sum). With ``counted``, ``values`` already
    holds one materialised row per (groups, value) with its multiplicity in ``weight``. ``targets`` holds
    ``groups``, a ``target`` label and a ``rank``. Returns ``groups, target, value``: the smallest
    value whose count of values less than or equal to it reaches ``rank``.
    """
    groups = list(groups)
    if not groups:
        whole = F.lit(0).alias("__all")
        cols = [whole, value] + ([weight] if weight else [])
        picked = values_at_ranks(values.select(*cols), ["__all"], value,
                                 targets.select(whole, "target", "rank"), buckets, weight, counted)
        return picked.drop("__all")
    counts = (values.select(*groups, value, F.col(weight).cast("long").alias("__n")) if counted
              else count_values(values, groups, value, weight))
    counts = with_value_bucket(counts, value, buckets, "__bucket")
    cells = counts.groupBy(*groups, "__bucket").agg(F.sum("__n").alias("__cn"))
    by_group = Window.partitionBy(*groups).orderBy("__bucket")
    cells = cells.select(*groups, "__bucket", (F.sum("__cn").over(by_group) - F.col("__cn")).alias("__lo"),
                         F.sum("__cn").over(by_group).alias("__hi"))
    pairs = join_on_groups(targets, cells, groups)
    chosen = pairs.where((F.col("rank") > F.col("__lo")) & (F.col("rank") <= F.col("__hi")))
    chosen = chosen.select(*groups, "target", "rank", "__bucket", "__lo")
    cand = join_on_groups(chosen, counts, [*groups, "__bucket"])
    in_cell = Window.partitionBy(*groups, "target").orderBy(value)
    cand = cand.withColumn("__cum", F.col("__lo") + F.sum("__n").over(in_cell))
    return (cand.where(F.col("__cum") >= F.col("rank"))
            .groupBy(*groups, "target").agg(F.min(value).alias(value)))


def count_values(values: DataFrame, groups: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """Distinct (groups, value) with multiplicity ``__n``, checkpointed: the selection reads them
    more than once (sizes, bucket bounds, cells), and the input is aggregated only once."""
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return materialize(values.groupBy(*groups, value).agg(n.cast("long").alias("__n")))


def median_by(values: DataFrame, groups: Sequence[str], value: str, out: str = "median",
              buckets: int = 64) -> DataFrame:
    """Exact median of ``value`` per group: the mean of the two middle values when their number is even."""
    groups = list(groups)
    counts = count_values(values, groups, value)
    sizes = counts.groupBy(*groups).agg(F.sum("__n").alias("__size"))
    lo = sizes.select(*groups, F.lit("lo").alias("target"), F.floor((F.col("__size") + 1) / 2).alias("rank"))
    hi = sizes.select(*groups, F.lit("hi").alias("target"), F.ceil((F.col("__size") + 1) / 2).alias("rank"))
    picked = values_at_ranks(counts, groups, value, lo.unionByName(hi), buckets, "__n", counted=True)
    return picked.groupBy(*groups).agg(F.avg(value).alias(out))


def nearest_rank_percentiles(values: DataFrame, groups: Sequence[str], value: str,
                             percents: Sequence[int], buckets: int = DEFAULT_BUCKETS,
                             weight: str | None = None) -> DataFrame:
    """Nearest-rank percentiles per group: for p% the smallest value with at least ceil(p·n/100)
    values at or below it. Returns ``groups, n`` and one column ``p<percent>`` per percent.
    With ``weight``, each row stands for that many copies of its value."""
    groups = list(groups)
    if not groups:
        whole = F.lit(0).alias("__all")
        cols = [whole, value] + ([weight] if weight else [])
        return nearest_rank_percentiles(values.select(*cols), ["__all"], value, percents,
                                        buckets, weight).drop("__all")
    counts = count_values(values, groups, value, weight)
    sizes = counts.groupBy(*groups).agg(F.sum("__n").cast("long").alias("n"))
    targets = None
    for p in percents:
        t = sizes.select(*groups, F.lit(f"p{p}").alias("target"),
                         F.floor((F.col("n") * p + 99) / 100).cast("long").alias("rank"))
        targets = t if targets is None else targets.unionByName(t)
    picked = values_at_ranks(counts, groups, value, targets, buckets, "__n", counted=True)
    wide = picked.groupBy(*groups).pivot("target", [f"p{p}" for p in percents]).agg(F.first(value))
    return join_on_groups(sizes, wide, groups)
