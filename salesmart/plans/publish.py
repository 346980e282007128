"""Publishing marts as catalog tables that can be replaced safely.

Each version of a table is written to a new folder (``<root>/<table>/<run_id>``) as
Snappy-compressed Parquet; only after the write has succeeded is the table name created or
switched to that folder. Readers therefore see the old version until the switch, and a failed
write leaves the old version readable. Old version folders are kept for the caller to expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import new_run_id
from salesmart.sources.catalog import quote_name


def version_path(root: str, table: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{table.split('.')[-1]}/{run_id}"


def write_version(df: DataFrame, path: str, compression: str = "snappy") -> str:
    """Write one table version to a folder that must not exist yet."""
    df.write.mode("errorifexists").option("compression", compression).parquet(path)
    return path


def register_published(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> None:
    """Make files already written at ``path`` queryable as ``table`` without copying them.

    An existing name is switched to the new location; cached metadata of the name is refreshed
    so readers see the new files."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {quote_name(table)} SET LOCATION '{path}'")
    else:
        spark.catalog.createTable(table, path=path, source=fmt)
    spark.catalog.refreshTable(table)


def publish(spark: SparkSession, df: DataFrame, table: str, root: str, run_id: str | None = None,
            compression: str = "snappy", table_format: str = "parquet") -> str:
    """Write ``df`` as a new version of ``table`` under ``root`` and switch the name to it.

    With ``table_format='iceberg'`` and an Iceberg catalog configured in the session, the table
    is instead replaced atomically by the catalog (``createOrReplace``), which keeps the old
    snapshot readable until the commit; that path needs the Iceberg runtime on the classpath."""
    if table_format == "iceberg":
        (df.writeTo(table).using("iceberg")
         .tableProperty("write.format.default", "parquet")
         .tableProperty("write.parquet.compression-codec", compression)
         .createOrReplace())
        return table
    path = write_version(df, version_path(root, table, run_id or new_run_id()), compression)
    register_published(spark, table, path)
    return path


def publish_all(spark: SparkSession, frames: dict[str, DataFrame], root: str, run_id: str | None = None,
                compression: str = "snappy") -> dict[str, str]:
    """Write every table first, then switch all names: a failure while writing switches none."""
    run_id = run_id or new_run_id()
    paths = {table: write_version(df, version_path(root, table, run_id), compression) for table, df in frames.items()}
    for table, path in paths.items():
        register_published(spark, table, path)
    return paths
