"""Picking up delivered CSV files as they land.

A file stream source lists the landing folder, remembers in its checkpoint which files it has
already taken, and hands each new file to exactly one micro-batch. Rows are parsed with the
feed's fixed schema (header skipped per file), tagged with their source file and appended to a
typed Parquet table whose commit log makes the append exactly-once across restarts. A second,
metadata-only stream over the same folder logs every file taken — also a file that holds only
its header line — with its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.sources.delimited import reader_options, text_schema, typed_fields


def ingest_feed(spark: SparkSession, landing: str, table_path: str, checkpoint: str, schema: T.StructType,
                max_files: int | None = None) -> None:
    """Parse every not-yet-processed file under ``landing`` and append its rows to ``table_path``;
    the files taken are logged in ``<table_path>_files``."""
    reader = spark.readStream.schema(text_schema(schema)).options(**reader_options())
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    raw = reader.csv(landing)
    rows = raw.select(*typed_fields(raw, schema), F.col("_metadata.file_path").alias("source_file"))
    query = (rows.writeStream.format("parquet").outputMode("append")
             .option("path", table_path).option("checkpointLocation", f"{checkpoint}/rows")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    files = (spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
             .schema("path string, modificationTime timestamp, length long, content binary"))
    if max_files:
        files = files.option("maxFilesPerTrigger", str(max_files))
    listing = files.load(landing).select(F.col("path").alias("source_file"), F.col("length").alias("bytes"))
    logged = (listing.writeStream.format("parquet").outputMode("append")
              .option("path", f"{table_path}_files").option("checkpointLocation", f"{checkpoint}/files")
              .trigger(availableNow=True).start())
    logged.awaitTermination()


def ingested_summary(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Per feed: distinct source files and rows appended so far."""
    parts = []
    for feed, path in tables.items():
        files = spark.read.parquet(f"{path}_files").agg(F.count_distinct("source_file").alias("files"))
        rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(files.select(F.lit(feed).alias("feed"), "files", rows.scalar().alias("rows")))
    return reduce(DataFrame.unionByName, parts)
