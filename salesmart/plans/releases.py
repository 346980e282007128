"""Releases: the three revenue marts, which readers see change together.

A release holds the rows of all marts in one stored table, each mart in files of its own. Every mart's name
is a view that picks its rows, so one change of the catalog switches, restores or refuses all of them, and a
filter on the mart's name skips the files of the others.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import marts
from salesmart.plans.refresh import MART_NAMES, marts_from_base
from salesmart.plans.stored_view import StoredView
from salesmart.session import path_exists
from salesmart.sources.catalog import quote_name

log = logging.getLogger(__name__)

MART_SCHEMAS = {"revenue_by_region": schemas.REVENUE_BY_REGION, "revenue_by_product": schemas.REVENUE_BY_PRODUCT,
                "monthly_trend": schemas.MONTHLY_TREND}
COLUMNS = ["table_name", "region", "product_id", "product_name", "category", "month", "total_orders", "units_sold",
           "total_revenue", "avg_order_value"]


def combined(frames: dict[str, DataFrame]) -> DataFrame:
    """The rows of all marts, ``table_name`` telling them apart; columns that a mart lacks are NULL."""
    named = [marts.in_published_order(name, df).withColumn("table_name", F.lit(name)) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named).select(*COLUMNS)


class MartReleases:
    """The marts of one namespace. ``stored`` keeps their versions."""

    def __init__(self, spark: SparkSession, namespace: str, root: str):
        self.spark, self.namespace, self.root = spark, namespace, root.rstrip("/")
        self.stored = StoredView(spark, f"{namespace}.marts", f"{self.root}/marts")

    def build(self, orders: DataFrame, customers: DataFrame, products: DataFrame) -> str:
        """Store the marts of these rows as a version that nobody sees yet."""
        base = marts.mart_base(orders).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self.stored.write(combined(marts_from_base(base, customers, products)))
        finally:
            base.unpersist()

    def show(self, version: str, **notes: str) -> None:
        self.stored.show(version, **notes)
        for name, schema in MART_SCHEMAS.items():
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {quote_name(f'{self.namespace}.{name}')} AS SELECT "
                           f"{', '.join(schema.names)} FROM {quote_name(self.stored.name)} WHERE table_name = '{name}'")

    def publish(self, orders: DataFrame, customers: DataFrame, products: DataFrame, **notes: str) -> str:
        version = self.build(orders, customers, products)
        self.show(version, **notes)
        return version

    def orders_counted(self, version: str | None = None) -> int:
        """The orders of all months of the trend."""
        return self.stored.read(version).where("table_name = 'monthly_trend'").agg(F.sum("total_orders")).first()[0] or 0

    def publish_checked(self, orders: DataFrame, customers: DataFrame, products: DataFrame) -> bool:
        """Publish the marts unless they count fewer orders than the live ones. A refusal is logged and added
        to :meth:`refusals` with both counts; readers keep what they have."""
        version = self.build(orders, customers, products)
        new, live = self.orders_counted(version), self.orders_counted() if self.stored.live() else None
        if live is not None and new < live:
            log.warning("%s: refused marts of %d orders, %d are live", self.namespace, new, live)
            row = self.spark.createDataFrame([(version, new, live)], "version string, new_orders long, live_orders long")
            row.withColumn("refused_at", F.current_timestamp()).write.mode("append").parquet(f"{self.root}/refusals")
            return False
        self.show(version)
        return True

    def refusals(self) -> DataFrame:
        schema, path = "version string, new_orders long, live_orders long, refused_at timestamp", f"{self.root}/refusals"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def summary(self) -> list[tuple[str, int, float | None]]:
        """For each mart its name, rows and revenue, read by name."""
        revenue = F.round(F.sum("total_revenue"), 2)
        return [(name, *self.spark.table(f"{self.namespace}.{name}").agg(F.count(F.lit(1)), revenue).first()) for name in MART_NAMES]
