"""Repeated runs of lines across documents, found by prefix doubling; later copies are deleted.

Every line has an id, and each position in a document starts a suffix of line ids. Doubling gives the
same name to suffixes that share their first 1, 2, 4, 8, ... lines; names that occur once drop out, so
the tables shrink with every round. Suffixes with a common name are one interval of the suffix array,
whose common prefix is at least that long. Walking from the longest names down to single lines, each
suffix extends the run that it shares with an earlier position until no earlier copy goes on. That is
the longest repeated run starting there. Runs of at least ``min_words`` words are deleted, but for
their first copy: the one in the document with the smallest id, and there the first.

Everything is DataFrame operations on small rows of names and positions. A line that very many documents
share is counted before it is shuffled.

Lines end at line feeds; null texts stay null and have no lines. Null ids come last. A document that
only repeats others keeps an empty text. Rows with equal ids are told apart by a generated key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import WORD, stored

MIN_WORDS = 50


def _repeated(rows: DataFrame) -> DataFrame:
    """Rows whose ``name`` occurs more than once."""
    often = rows.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    return rows.join(often, "name", "left_semi")


def _at(rows: DataFrame, names: DataFrame, ahead: Column) -> DataFrame:
    """Rows with the ``next_name`` that starts ``ahead`` lines further on in the same document."""
    later = names.select("row_id", F.col("pos").alias("then"), F.col("name").alias("next_name"))
    return rows.withColumn("then", F.col("pos") + ahead).join(later, ["row_id", "then"]).drop("then")


def _levels(lines: DataFrame) -> list[DataFrame]:
    """``row_id, pos, name`` for runs of 1, 2, 4, ... lines that occur more than once."""
    levels = [stored(_repeated(lines), "names")]
    while not levels[-1].isEmpty():
        pairs = _at(levels[-1], levels[-1], F.lit(1 << len(levels) - 1))
        levels.append(stored(_repeated(pairs.select("row_id", "pos", F.xxhash64("name", "next_name").alias("name"))), "names"))
    return levels[:-1]


def earlier_runs(lines: DataFrame, order: DataFrame) -> DataFrame:
    """``row_id, pos, len, source``: from each position, the longest run that also starts earlier.

    ``lines`` has ``row_id, pos, name``; ``order`` has ``row_id, doc``, the place of each document.
    ``source`` is the document of the earlier copy."""
    levels = _levels(lines)
    if not levels:
        return lines.select("row_id", "pos", F.lit(0).alias("len"), F.lit(None).cast(order.schema["doc"].dataType).alias("source")).limit(0)
    # A guide stands for the first copy of a shared run, so that later copies can extend along with it.
    rows = levels[0].join(order, "row_id").select(
        "row_id", "pos", F.struct("doc", "pos").alias("key"), F.lit(0).alias("len"), F.lit(0).cast("long").alias("run"),
        F.lit(False).alias("guide"), F.lit(None).cast(order.schema["doc"].dataType).alias("source"))
    for k in range(len(levels) - 1, -1, -1):
        tried = _at(rows, levels[k], F.col("len")).withColumn("more", F.xxhash64("len", "run", "next_name"))
        groups = tried.groupBy("more").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
        met = tried.join(groups, "more")
        longer = [F.col("len") + (1 << k), F.col("more")]
        step = met.select(
            "row_id", "pos", "key", longer[0].alias("len"), longer[1].alias("run"),
            (F.col("key") == F.col("first")).alias("guide"), F.when(F.col("key") != F.col("first"), F.col("first.doc")).alias("source"),
            F.col("guide").alias("was_guide")).where("guide or not was_guide").drop("was_guide")
        # Whoever found an earlier copy goes on from there; first copies also stay where they are.
        step = stored(step, "runs")
        gone = step.where("not guide").select("row_id", "pos", "guide")
        rows = stored(rows.join(gone, ["row_id", "pos", "guide"], "left_anti").select(step.columns).unionByName(step), "runs")
    return rows.where("len > 0 and not guide").select("row_id", "pos", "len", "source")


def delete_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Per document: id, ``n_lines``, ``n_removed``, ``removed`` (first and last line, from 0), ``copied_from`` and the ``text`` left."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("id"), F.col(text_col).alias("text")), "documents")
    order = rows.select("row_id", F.struct(F.col("id").isNull().alias("no_id"), "id", "row_id").alias("doc"))
    split = rows.select("row_id", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    lines = stored(split.select("row_id", "pos", F.xxhash64("line").alias("name"), F.regexp_count("line", F.lit(WORD)).alias("words")), "lines")
    found = earlier_runs(lines.select("row_id", "pos", "name"), order)
    # Words up to each line's end, within one document.
    through = lines.select("row_id", F.col("pos").alias("last"), F.sum("words").over(Window.partitionBy("row_id").orderBy("pos")).alias("through"),
                           "words")
    found = found.withColumn("last", F.col("pos") + F.col("len") - 1)
    found = found.join(through.drop("words"), ["row_id", "last"]).join(
        through.select("row_id", F.col("last").alias("pos"), (F.col("through") - F.col("words")).alias("before")), ["row_id", "pos"])
    found = found.where(F.col("through") - F.col("before") >= min_words)
    # Overlapping runs of a document become one range.
    by_pos = Window.partitionBy("row_id").orderBy("pos", "last")
    reach = F.max("last").over(by_pos.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("opens", F.coalesce(F.col("pos") > reach + 1, F.lit(True)).cast("int"))
    found = found.withColumn("range", F.sum("opens").over(by_pos.rowsBetween(Window.unboundedPreceding, 0)))
    ranges = found.groupBy("row_id", "range").agg(F.min("pos").alias("first"), F.max("last").alias("last"), F.collect_set("source.id").alias("ids"))
    ranges = ranges.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("removed"),
                                          F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("copied_from"))
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: ~F.exists("removed", lambda r: i.between(r["first"], r["last"]))), "\n")
    n_removed = F.aggregate("removed", F.lit(0), lambda n, r: n + (r["last"] - r["first"] + 1).cast("int"))
    # Ranges grow with the documents, so they are never broadcast.
    return rows.join(stored(ranges, "ranges").hint("merge"), "row_id", "left").select(
        F.col("id").alias(id_col), F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).alias("n_lines"),
        F.coalesce(n_removed, F.lit(0)).alias("n_removed"), "removed", "copied_from",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias(text_col))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder without the line runs that earlier documents hold."""
    return delete_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
