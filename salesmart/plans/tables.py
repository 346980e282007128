"""Maintained tables: partitioned order history, current-state tables merged by key, and the
clean/quarantine split of validated orders.

Every write goes to a folder the job owns. Current-state tables are versioned: a merge writes
the merged rows to a new version folder and then adds a marker naming it, so a failed merge
leaves the previous version live and re-running a merge is harmless.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import month_of
from salesmart.operators.analysis import latest_rows
from salesmart.session import list_names, new_run_id, path_exists, touch


# Partitioned history ---------------------------------------------------------------------------

def write_by_month(df: DataFrame, path: str, date_col: str = "order_date",
                   rewrite: list[str] | None = None, rewrite_rows: DataFrame | None = None) -> None:
    """Write rows to a new table at ``path`` partitioned by ``month`` of ``date_col`` (a NULL
    date gets its own partition), then, for the months in ``rewrite``, replace just those
    partitions with the matching rows of ``rewrite_rows`` (default: ``df`` again).

    Rows are first rebalanced by month, so a month gets few files; adaptive execution splits a busy
    month over several tasks.
    The rewrite uses dynamic partition overwrite, so only the partitions being rewritten — all
    written by this same call — are replaced."""
    (df.withColumn("month", month_of(date_col)).hint("rebalance", F.col("month"))
     .write.mode("errorifexists").partitionBy("month").option("compression", "snappy").parquet(path))
    if rewrite:
        source = rewrite_rows if rewrite_rows is not None else df
        rows = source.withColumn("month", month_of(date_col)).where(F.col("month").isin(rewrite))
        (rows.hint("rebalance", F.col("month")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").option("compression", "snappy").parquet(path))


def rows_per_month(spark: SparkSession, path: str) -> DataFrame:
    """Rows per partition of a month-partitioned table; the partition column is read as text."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.groupBy(F.col("month").cast("string").alias("month")).agg(F.count(F.lit(1)).alias("rows"))


# Current-state tables --------------------------------------------------------------------------

def _versions_dir(path: str) -> str:
    return f"{path.rstrip('/')}/commits"


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the live version of a versioned table, or None if it has none yet.

    Each commit adds one empty marker file named ``<commit>--<id>`` after its version folder
    ``v-<commit>-<id>`` is fully written; the greatest commit names the live version. Markers are
    never rewritten, so switching never deletes anything."""
    names = [n for n in list_names(spark, _versions_dir(path)) if "--" in n]
    if not names:
        return None
    commit, tag = max(names).split("--", 1)
    return f"{path.rstrip('/')}/v-{commit}-{tag}"


def _committed(spark: SparkSession, path: str, commit: str) -> bool:
    return any(n.split("--", 1)[0] == commit for n in list_names(spark, _versions_dir(path)))


def _commit(spark: SparkSession, path: str, commit: str, tag: str) -> None:
    touch(spark, f"{_versions_dir(path)}/{commit}--{tag}")


def read_current(spark: SparkSession, path: str, schema) -> DataFrame:
    version = current_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version)


def merge_latest(spark: SparkSession, path: str, updates: DataFrame, key: str, order: str = "loaded_at") -> str:
    """Upsert ``updates`` into the versioned table at ``path``: one row per key, the greatest
    ``order`` winning, ties broken deterministically. Merging the same rows again changes
    nothing, and an older row arriving after a newer one does not replace it. If another merge
    committed meanwhile, this one raises instead of dropping the other's rows; run it again."""
    live = current_version(spark, path)
    current = spark.createDataFrame([], updates.schema) if live is None else spark.read.schema(updates.schema).parquet(live)
    merged = latest_rows(current.unionByName(updates), key, order)
    commit, tag = f"{time.time_ns():020d}", new_run_id()
    version = f"{path.rstrip('/')}/v-{commit}-{tag}"
    merged.write.mode("errorifexists").option("compression", "snappy").parquet(version)
    if current_version(spark, path) != live:
        raise RuntimeError(f"{path} changed during the merge")
    _commit(spark, path, commit, tag)
    return version


# Validation split ------------------------------------------------------------------------------

def split_validated(validated: DataFrame, out: str) -> dict[str, str]:
    """Write validated rows once, split by outcome: rows without reasons land in the clean table
    folder, the others (with their reasons) in the quarantine folder. One pass over the input
    writes both tables; returns table -> folder."""
    kind = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    (validated.withColumn("outcome", kind).write.mode("errorifexists").partitionBy("outcome")
     .option("compression", "snappy").parquet(out))
    return {"clean": f"{out}/outcome=clean", "quarantine": f"{out}/outcome=quarantine"}


def split_counts(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Rows written to each table of a validation split (a missing folder holds no rows)."""
    parts = []
    for table, folder in folders.items():
        if path_exists(spark, folder):
            n = spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("rows"))
        else:
            n = spark.createDataFrame([(0,)], "rows long")
        parts.append(n.select(F.lit(table).alias("table"), "rows"))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) stating what the maintained tables hold.
def _latest_sql(table: str, key: str, columns: list[str]) -> str:
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in columns if c not in (key, "loaded_at"))
    return f"""
SELECT {", ".join(columns)} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY loaded_at DESC, {ties}) AS rn
  FROM {table} WHERE {key} IS NOT NULL)
WHERE rn = 1
"""


CURRENT_ORDERS_SQL = _latest_sql("purchases", "order_id", ["order_id", "customer_id", "product_id", "quantity",
                                                           "unit_price", "order_date", "status", "loaded_at"])
CURRENT_CUSTOMERS_SQL = _latest_sql("buyers", "customer_id", ["customer_id", "name", "email", "region",
                                                              "signup_date", "loaded_at"])
CURRENT_PRODUCTS_SQL = _latest_sql("goods", "product_id", ["product_id", "product_name", "unit_price", "category",
                                                           "loaded_at"])

WRITE_ORDERS_BY_MONTH_SQL = "SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*) AS rows FROM purchases GROUP BY 1"


def replace_by_key(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], commit: str,
                   drop: DataFrame | None = None) -> bool:
    """Replace the rows of ``keys`` present in ``rows`` in the versioned table at ``path`` and
    commit the result under the name ``commit`` (for example a zero-padded micro-batch id).

    Returns False without writing when ``commit`` is already committed, so replaying a batch
    after a failure never applies it twice. Keys compare NULL-safely. Keys listed in ``drop``
    are removed as well, whether or not ``rows`` brings them back."""
    if _committed(spark, path, commit):
        return False
    current = read_current(spark, path, rows.schema)
    gone = rows.select(*keys) if drop is None else rows.select(*keys).unionByName(drop.select(*keys))
    kept = current.join(gone, [current[k].eqNullSafe(gone[k]) for k in keys], "left_anti")
    tag = new_run_id()
    version = f"{path.rstrip('/')}/v-{commit}-{tag}"
    kept.unionByName(rows).write.mode("errorifexists").option("compression", "snappy").parquet(version)
    _commit(spark, path, commit, tag)
    return True
