"""The daily job: declare the raw sources, rebuild the three revenue marts from all history,
publish and register them.

All three marts are derived from sums of the completed orders per customer, per product and per
month, which one scan of the order fact forms together. They are persisted for the run and released
afterwards. The marts are written to new folders and all
names are switched only after every write succeeded; each run appends its id, tables, paths and
row counts to a run log.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions import money, safe_ratio
from salesmart.operators import marts
from salesmart.plans.publish import publish_all
from salesmart.session import new_run_id
from salesmart.sources.catalog import declare_sources, ensure_namespace, table_row_counts

MART_NAMES = ("revenue_by_region", "revenue_by_product", "monthly_trend")

_MEASURES = ("n_orders", "revenue", "n_amounts", "units")


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in _MEASURES])


def marts_from_base(base: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The three revenue marts, each equal to its direct definition in :mod:`salesmart.operators.marts`."""
    per_customer = marts.base_level(base, "customer_id")
    region = _sum_by(per_customer.join(customers.select("customer_id", "region"), "customer_id"), "region")
    per_product = marts.base_level(base, "product_id").select("product_id", *_MEASURES)
    product = _sum_by(per_product.join(products.select("product_id", "product_name", "category"), "product_id"),
                      "product_id", "product_name", "category")
    trend = marts.base_level(base, "month")
    return {
        "revenue_by_region": region.select(
            "region", F.col("n_orders").alias("total_orders"), money("revenue").alias("total_revenue"),
            money(safe_ratio("revenue", "n_amounts")).alias("avg_order_value")),
        "revenue_by_product": product.select(
            "product_id", "product_name", "category", F.col("units").alias("units_sold"),
            money("revenue").alias("total_revenue")),
        "monthly_trend": trend.select("month", F.col("n_orders").alias("total_orders"),
                                      money("revenue").alias("total_revenue")),
    }


def record_run(spark: SparkSession, log_path: str, run_id: str, paths: dict[str, str]) -> None:
    """Append one row per published table to the run log (Parquet)."""
    rows = [(run_id, table, path) for table, path in paths.items()]
    log = spark.createDataFrame(rows, "run_id string, table_name string, path string")
    log.withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(log_path)


def full_refresh(spark: SparkSession, source_paths: dict[str, str], out_root: str, fmt: str = "csv",
                 raw_namespace: str = "sales", mart_namespace: str = "sales_processed",
                 run_id: str | None = None) -> DataFrame:
    """Declare ``orders``, ``customers`` and ``products`` over ``source_paths``, rebuild and publish
    the marts under ``out_root``, and return (table_name, row_count) of the published tables."""
    run_id = run_id or new_run_id()
    ensure_namespace(spark, raw_namespace, f"{out_root}/_catalog/{raw_namespace}")
    ensure_namespace(spark, mart_namespace, f"{out_root}/_catalog/{mart_namespace}")
    raw = declare_sources(spark, raw_namespace, source_paths, schemas.FEEDS, fmt)
    sources = {name: spark.table(table) for name, table in raw.items()}
    base = marts.mart_base(sources["orders"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        built = marts_from_base(base, sources["customers"], sources["products"])
        frames = {f"{mart_namespace}.{name}": marts.in_published_order(name, df) for name, df in built.items()}
        paths = publish_all(spark, frames, f"{out_root}/marts", run_id)
    finally:
        base.unpersist()
    record_run(spark, f"{out_root}/runs", run_id, paths)
    return table_row_counts(spark, {name: f"{mart_namespace}.{name}" for name in MART_NAMES})


# Reference SQL (DuckDB dialect): the rows each published mart holds.
FULL_REFRESH_SQL = """
WITH done AS (SELECT * FROM purchases WHERE status = 'completed')
SELECT 'revenue_by_region' AS table_name, COUNT(*) AS row_count
FROM (SELECT DISTINCT region FROM buyers SEMI JOIN done USING (customer_id))
UNION ALL SELECT 'revenue_by_product', COUNT(*)
FROM (SELECT DISTINCT product_id, product_name, category FROM goods SEMI JOIN done USING (product_id))
UNION ALL SELECT 'monthly_trend', COUNT(*) FROM (SELECT DISTINCT date_trunc('month', order_date) FROM done)
"""
