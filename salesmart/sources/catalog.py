"""Catalog declarations of raw sources: namespaces and external tables over file folders.

Declaring a source only records its location, format and fixed schema; no rows are read. A
re-declaration drops the old catalog entry first (never the files, since the tables are
external), so the daily job can run again and again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.text import typed_sql
from salesmart.session import few_listing_tasks, new_run_dir
from salesmart.sources.delimited import reader_options, text_schema


def quote_name(name: str) -> str:
    """Back-quote each part of a dotted table name."""
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it does not exist, optionally at an explicit location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def register_source(spark: SparkSession, table: str, path: str, schema: T.StructType,
                    fmt: str = "csv", quoted: bool = False) -> None:
    """(Re-)declare ``table`` over the files below ``path`` with a fixed schema.

    For ``fmt='csv'`` the delivered-feed conventions apply: one header line per file, fields split at commas,
    no quoting unless ``quoted``, and ``\\N`` for NULL. The files are then declared as ``<table>_text``, all of
    text, and ``table`` is a view that types the fields as :func:`read_delimited` does.

    Creating a table lists its folder, and so does the view over it. The table is therefore created over a place
    without files and then moved, which leaves one listing."""
    if fmt == "csv":
        _drop_declaration(spark, f"{table}_text")
        _drop_declaration(spark, table)
        spark.catalog.createTable(f"{table}_text", path=new_run_dir(spark, "no_files"), source=fmt, schema=text_schema(schema),
                                  **reader_options(quoted))
        spark.sql(f"ALTER TABLE {quote_name(f'{table}_text')} SET LOCATION '{path}'")
        fields = ", ".join(f"{typed_sql(f.name, f.dataType)} AS `{f.name}`" for f in schema.fields)
        with few_listing_tasks(spark):
            spark.sql(f"CREATE VIEW {quote_name(table)} AS SELECT {fields} FROM {quote_name(f'{table}_text')}")
    else:
        _drop_declaration(spark, table)
        spark.catalog.createTable(table, path=path, source=fmt, schema=schema)


def _drop_declaration(spark: SparkSession, table: str) -> None:
    """Forget an external table or a view; their files stay."""
    if not spark.catalog.tableExists(table):
        return
    kind = spark.catalog.getTable(table).tableType
    if kind not in ("EXTERNAL", "VIEW"):
        raise ValueError(f"{table} is a {kind.lower()} table; dropping it would delete its data")
    spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {quote_name(table)}")


def declare_sources(spark: SparkSession, namespace: str, paths: dict[str, str], schemas: dict[str, T.StructType],
                    fmt: str = "csv", location: str | None = None) -> dict[str, str]:
    """Create ``namespace`` and declare one table per source; returns source -> table name."""
    ensure_namespace(spark, namespace, location)
    names = {}
    for source, path in paths.items():
        name = f"{namespace}.{source}"
        register_source(spark, name, path, schemas[source], fmt)
        names[source] = name
    return names


def table_row_counts(spark: SparkSession, tables: dict[str, str], label: str = "table_name") -> DataFrame:
    """One row per table: its label and the rows a full scan of it returns."""
    parts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(source).alias(label), "row_count") for source, name in tables.items()]
    return reduce(DataFrame.unionByName, parts)
