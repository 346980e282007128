"""Helpers shared by the corpus operators: intermediate tables, row keys and word patterns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import new_run_dir, remove_folder

#: White space between words, as a Java and Python character class body.
SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's shared checkpoint folder and read it back.

    This cuts the lineage: later steps survive lost executors without recomputing ``df``, and
    generated row keys keep their values. Each call uses a new folder."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like :func:`stored` whose tables are deleted at the end of the block."""
    made = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        made.append(new_run_dir(spark, name))
        df.write.parquet(made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    try:
        yield keep
    finally:
        for path in made:
            remove_folder(spark, path)


def identified(docs: DataFrame, name: str) -> DataFrame:
    """``row_id, row``: every row packed in a struct beside a stable key, whatever its columns are called."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")), name)


def text_of(col: str | Column) -> Column:
    """The text, with null counting as empty."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(col, UPPER, LOWER)


def first_row(id_col: str | Column, row_id: str = "row_id") -> Column:
    """Sort key whose minimum is the row with the smallest id; null ids come last, ties go by row key."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.struct(col.isNull().alias("no_id"), col.alias("id"), F.col(row_id).alias("row_id"))
