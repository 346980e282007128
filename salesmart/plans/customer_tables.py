"""Stored customer tables: the history that deliveries extend, and the removal of personal details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.history import VERSION_COLUMNS, customer_versions, extend_history
from salesmart.plans.stored_view import StoredView


def keep_history(stored: StoredView, rows: DataFrame) -> DataFrame:
    """Extend the stored history with delivered rows and return it. Rows that it knows change nothing."""
    history = extend_history(stored.read(), rows) if stored.live() else customer_versions(rows)
    stored.replace(history)
    return stored.read().select(*VERSION_COLUMNS)


def with_activity(customers: DataFrame, orders: DataFrame, cutoff: str) -> DataFrame:
    """Adds ``active``: whether a customer signed up or ordered anything on or after ``cutoff``. Rows without
    an id count as active, since nothing tells whose they are."""
    day = F.to_date(F.lit(cutoff))
    seen = (customers.where(F.col("signup_date") >= day).select("customer_id")
            .unionByName(orders.where(F.col("order_date") >= day).select("customer_id")))
    active = seen.where("customer_id IS NOT NULL").distinct().withColumn("seen", F.lit(True))
    return (customers.join(active, "customer_id", "left")
            .select(*customers.columns, (F.col("customer_id").isNull() | F.col("seen").isNotNull()).alias("active")))


def anonymise_inactive(stored: StoredView, orders: DataFrame, cutoff: str) -> list[str]:
    """Remove name and email of inactive customers from a stored table and delete the versions that still
    hold them. Returns versions of earlier sessions, which only the owner of the storage may delete; the
    removal is complete when they are gone. A second run changes nothing."""
    customers = with_activity(stored.read(), orders, cutoff)
    found = ~F.col("active") & (F.col("name").isNotNull() | F.col("email").isNotNull())
    if not customers.where(found).isEmpty():
        without = [F.when(F.col("active"), F.col(c)).alias(c) if c in ("name", "email") else F.col(c) for c in stored.read().columns]
        stored.replace(customers.select(*without))
    return stored.expire(1)[1]


# Reference SQL (DuckDB dialect): the stored customers after the removal, for a cutoff of 2025-01-01.
ANONYMISE_INACTIVE_CUSTOMERS_SQL = """
WITH active AS (
  SELECT customer_id FROM buyers WHERE signup_date >= DATE '2025-01-01'
  UNION SELECT customer_id FROM purchases WHERE order_date >= DATE '2025-01-01')
SELECT b.customer_id, CASE WHEN kept THEN name END AS name, CASE WHEN kept THEN email END AS email, region, signup_date, loaded_at
FROM (SELECT *, customer_id IS NULL OR EXISTS (SELECT 1 FROM active a WHERE a.customer_id = buyers.customer_id) AS kept FROM buyers) b
"""
