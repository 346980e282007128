"""Mixing document sources to target weights.

Sources in code-point order, null last, weigh 5, 2, 1, 5, 2, 1 and so on, and share a total number of
words. No source is asked for more than ``most_epochs`` times what it has: its excess goes to the others
by weight until none is above. Every document gets a hash-random key. Within a source the documents are
taken in key order: whole epochs first, then up to the key at which the running word count comes
nearest to the rest of the budget. The running counts are prefix sums over key ranges, so no task
sorts a whole source, and the cut itself is one small row per source.

Null texts count as empty and are taken with the epochs around them. Rows with the same id and text
share a key and are taken together. Reruns give the same mix. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import WORD, stored, text_of

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2
#: Most rows in one range of a source, about.
RANGE_ROWS = 10_000


def source_name(col: Column) -> Column:
    """The source as a join key that is never null and sorts by code point, null last."""
    return F.when(col.isNull(), "-").otherwise(F.concat(F.lit("+"), col.cast("string")))


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST_EPOCHS) -> DataFrame:
    """Adds ``target`` to ``source, source_size`` (one row per source name).

    Resharing ends where every source gets the smaller of its cap and ``level * weight``. With sources
    sorted by cap per weight, the level is the first that leaves the next source below its cap."""
    index = F.pmod(F.row_number().over(Window.orderBy("source")) - 1, F.lit(len(weights))) + 1
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), index.cast("int")).cast("double"))
               .withColumn("cap", F.col("source_size") * float(most)).withColumn("ratio", F.col("cap") / F.col("weight")))
    order = Window.orderBy("ratio", "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = weighed.withColumn("level", level).withColumn("place", F.row_number().over(order))
    fits = F.when(F.col("level") <= F.col("ratio"), F.struct("place", "level"))
    found = F.min(fits).over(Window.partitionBy())["level"]
    return levels.withColumn("target", F.least("cap", F.coalesce(found * F.col("weight"), F.col("cap")))).select(
        "source", "source_size", "target")


def source_cuts(items: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, epochs, cut``: whole epochs, and the largest key taken once more (null: none)."""
    # Keys are spread evenly over the 64-bit range, so equal ranges of a source hold about equally many.
    ranges = -(-items.count() // RANGE_ROWS) or 1
    place = F.floor((F.col("key") / F.lit(2.0 ** 64) + 0.5) * ranges)
    keyed = items.groupBy("source", place.alias("range"), "key").agg(F.sum("size").alias("size"))
    words = items.groupBy("source", place.alias("range")).agg(F.sum("size").alias("words"))
    start = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.select("source", epochs.alias("epochs"),
                             (F.col("target") - epochs * F.col("source_size")).alias("rest"))
    starts = words.select("source", "range", start.alias("start")).join(budgets, "source")
    running = F.sum("size").over(Window.partitionBy("source", "range").orderBy("key"))
    # Rows meet only one small row of their range, never all rows of their source.
    summed = keyed.withColumn("within", running).join(starts, ["source", "range"])
    # A document that crosses the budget is taken when that comes nearer to it.
    taken = (F.col("rest") > 0) & (F.col("start") + F.col("within") - F.col("size") / 2 <= F.col("rest"))
    return summed.groupBy("source", "epochs").agg(F.max(F.when(taken, F.col("key"))).alias("cut"))


def draw_key(id_col: Column, text: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), id_col, text)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights=WEIGHTS, share: float = SHARE, most: int = MOST_EPOCHS, seed: int = 1) -> DataFrame:
    """``id, size, source_size, target, taken, times`` for every document."""
    text = text_of(text_col)
    items = stored(docs.select(
        F.col(id_col).alias("id"), source_name(F.col(source_col)).alias("source"), draw_key(F.col(id_col), text, seed).alias("key"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size")), "sizes")
    plan = _plan(items, weights, share, most)
    return items.join(plan, "source").select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * _times()).alias("taken"), _times().alias("times"))


def _plan(items: DataFrame, weights, share: float, most: int) -> DataFrame:
    """``source, source_size, target, epochs, cut``: one small row per source."""
    sizes = items.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    return stored(targets.join(source_cuts(items, targets), "source"), "cuts")


def _times() -> Column:
    return F.col("epochs") + F.coalesce((F.col("key") <= F.col("cut")).cast("long"), F.lit(0))


def draw_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights=WEIGHTS, share: float = SHARE, most: int = MOST_EPOCHS, seed: int = 1) -> DataFrame:
    """The mixed corpus: the documents with all their columns, repeated as often as the mix takes them."""
    packed = docs.select(F.struct("*").alias("row"))
    text = text_of(F.col("row")[text_col])
    key = draw_key(F.col("row")[id_col], text, seed).alias("key")
    source = source_name(F.col("row")[source_col]).alias("source")
    items = stored(packed.select(source, key, F.regexp_count(text, F.lit(WORD)).cast("long").alias("size")), "sizes")
    plan = _plan(items, weights, share, most)
    rows = packed.select("row", source, key).join(plan, "source").withColumn("times", _times())
    return rows.where("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def source_mix(spark, folder: str) -> DataFrame:
    """The mix of all documents of a folder."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet")).drop("times")
