"""The history of customers: every version of a customer with the period in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import money, safe_ratio, utc_day
from salesmart.operators import marts

VALUES = ["name", "email", "region", "signup_date"]
#: ``last_seen`` is the landing time of the last row that held these values.
VERSION_COLUMNS = ["customer_id", *VALUES, "valid_from", "valid_to", "last_seen"]


def customer_versions(rows: DataFrame) -> DataFrame:
    """Versions of the customers in delivered rows (``customer_id``, the values and ``loaded_at``).

    A version starts with the first row of a customer and wherever the values differ from those of the row
    before, NULL being equal to NULL; values that return start a new one. Of rows that landed at one time
    the greatest counts, as in the table of current customers. Rows without an id take no part."""
    landed = (rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "loaded_at")
              .agg(F.max(F.struct(*VALUES)).alias("values")))
    order = Window.partitionBy("customer_id").orderBy("loaded_at")
    before = F.lag("values").over(order)
    starts = (landed.select("*", (~F.col("values").eqNullSafe(before)).alias("starts"), F.lag("loaded_at").over(order).alias("previous_row"),
                            F.max("loaded_at").over(Window.partitionBy("customer_id")).alias("last_row")).where("starts"))
    later = F.lead(F.struct("loaded_at", "previous_row")).over(order)
    return starts.select("customer_id", "values.*", F.col("loaded_at").alias("valid_from"), later["loaded_at"].alias("valid_to"),
                         F.coalesce(later["previous_row"], "last_row").alias("last_seen"))


def extend_history(history: DataFrame, rows: DataFrame) -> DataFrame:
    """The history with newly delivered rows. Rows that landed no later than the last known row of their
    customer are known already and change nothing."""
    known = history.where("valid_to IS NULL").select("customer_id", "last_seen")
    new = rows.join(known, "customer_id", "left").where(F.col("last_seen").isNull() | (F.col("loaded_at") > F.col("last_seen")))
    new = new.select("customer_id", *VALUES, "loaded_at")
    # Only the open version of a customer can go on or end; closed ones stay as they are.
    touched = history.where("valid_to IS NULL").join(new.select("customer_id").distinct(), "customer_id", "left_semi")
    grown = customer_versions(new.unionByName(touched.select("customer_id", *VALUES, F.col("valid_from").alias("loaded_at"))))
    untouched = history.join(touched.select("customer_id", "valid_from"), ["customer_id", "valid_from"], "left_anti")
    return untouched.select(*VERSION_COLUMNS).unionByName(grown)


def revenue_by_region_when_ordered(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """The regional mart with each completed order in the region that its customer had on the order date.

    The version of an order is the latest that began on or before its date (in UTC), the first if all began
    later, and the last if the order has no date. Orders are summed per customer and day before they meet
    the versions: the sums of a large account are formed before the shuffle."""
    order = Window.partitionBy("customer_id").orderBy("valid_from")
    began = utc_day("valid_from")
    # Days from ``first_day`` up to the day before ``end_day``; the first and the last version are open.
    eras = versions.select("customer_id", "region", F.when(F.lag("valid_from").over(order).isNotNull(), began).alias("first_day"),
                           F.lead(began).over(order).alias("end_day"))
    days = marts.partial_sums(orders, "customer_id", "order_date")
    after, before = days["order_date"] >= eras["first_day"], days["order_date"] < eras["end_day"]
    undated = days["order_date"].isNull() & eras["end_day"].isNull()
    fits = undated | (days["order_date"].isNotNull() & F.coalesce(after, F.lit(True)) & F.coalesce(before, F.lit(True)))
    paired = days.join(eras, (days["customer_id"] == eras["customer_id"]) & fits)
    sums = paired.groupBy("region").agg(*[F.sum(c).alias(c) for c in ("n_orders", "revenue", "n_amounts")])
    return sums.select("region", F.col("n_orders").alias("total_orders"), money("revenue").alias("total_revenue"),
                       money(safe_ratio("revenue", "n_amounts")).alias("avg_order_value"))


# Reference SQL (DuckDB dialect) stating what the operators return.
_VERSIONS_SQL = """
WITH landed AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, loaded_at ORDER BY name DESC NULLS LAST, email DESC NULLS LAST,
             region DESC NULLS LAST, signup_date DESC NULLS LAST) AS place
    FROM buyers WHERE customer_id IS NOT NULL)
  WHERE place = 1),
compared AS (
  SELECT *, LAG(customer_id) OVER w IS NULL OR (name, email, region, signup_date) IS DISTINCT FROM
         (LAG(name) OVER w, LAG(email) OVER w, LAG(region) OVER w, LAG(signup_date) OVER w) AS starts
  FROM landed WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at)),
versions AS (
  SELECT customer_id, name, email, region, signup_date, loaded_at AS valid_from,
         LEAD(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS valid_to
  FROM compared WHERE starts)
"""

CUSTOMER_HISTORY_SQL = _VERSIONS_SQL + "SELECT * FROM versions"

REVENUE_BY_REGION_WHEN_ORDERED_SQL = _VERSIONS_SQL + """,
current_orders AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, customer_id DESC NULLS LAST,
             product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
             order_date DESC NULLS LAST, status DESC NULLS LAST) AS place
    FROM purchases WHERE order_id IS NOT NULL)
  WHERE place = 1 AND status = 'completed'),
ranked AS (
  SELECT o.order_id, o.quantity * o.unit_price AS amount, v.region,
         ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY
           CASE WHEN CAST(timezone('UTC', v.valid_from) AS DATE) <= COALESCE(o.order_date, DATE '9999-12-31')
                THEN epoch_us(v.valid_from) ELSE -epoch_us(v.valid_from) - 10000000000000000 END DESC) AS place
  FROM current_orders o JOIN versions v USING (customer_id))
SELECT region, COUNT(*) AS total_orders, ROUND(SUM(amount), 2) AS total_revenue, ROUND(AVG(amount), 2) AS avg_order_value
FROM ranked WHERE place = 1 GROUP BY region
"""
