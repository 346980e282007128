"""Why revenue changed between two years: units sold, prices paid, or products that came and went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import money, order_amount
from salesmart.operators import marts


def revenue_change_drivers(orders: DataFrame, products: DataFrame, first: int = 2024, second: int = 2025) -> DataFrame:
    """Per product category the revenue of both years and three effects that add up to the difference.

    For a product sold in both years, the change in units counts at the first year's average price and the
    change in price at the second year's units. Any other product's change is a range effect. ``products``
    has one row for each id; products that it lacks belong to the NULL category. Orders are summed by
    product before they meet the products."""
    amount, year = order_amount(), F.year("order_date")
    rows = marts.completed(orders).where(amount.isNotNull() & F.col("order_date").between(f"{first}-01-01", f"{second}-12-31")
                                         & year.isin(first, second))
    of = lambda value, which: F.coalesce(F.sum(F.when(year == which, value)), F.lit(0))
    sums = rows.groupBy("product_id").agg(
        of(F.col("quantity"), first).alias("u1"), of(F.col("quantity"), second).alias("u2"),
        of(amount, first).cast("double").alias("r1"), of(amount, second).cast("double").alias("r2"))
    both = (F.col("u1") > 0) & (F.col("u2") > 0)
    price1, price2 = F.try_divide("r1", "u1"), F.try_divide("r2", "u2")
    effects = sums.select("product_id", "r1", "r2",
                          F.when(both, (F.col("u2") - F.col("u1")) * price1).otherwise(0.0).alias("volume"),
                          F.when(both, (price2 - price1) * F.col("u2")).otherwise(0.0).alias("price"),
                          F.when(both, 0.0).otherwise(F.col("r2") - F.col("r1")).alias("range"))
    named = effects.join(products.select("product_id", "category"), "product_id", "left")
    total = lambda c, name: money(F.sum(c)).alias(name)
    return named.groupBy("category").agg(total("r1", f"revenue_{first}"), total("r2", f"revenue_{second}"),
                                         total("volume", "volume_effect"), total("price", "price_effect"), total("range", "range_effect"))


# Reference SQL (DuckDB dialect) for current orders and products.
REVENUE_CHANGE_DRIVERS_SQL = """
WITH orders AS (
  SELECT product_id, year(order_date) AS y, quantity AS q, quantity * unit_price AS a FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, customer_id DESC NULLS LAST,
             product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
             order_date DESC NULLS LAST, status DESC NULLS LAST) AS place
    FROM purchases WHERE order_id IS NOT NULL)
  WHERE place = 1 AND status = 'completed' AND quantity * unit_price IS NOT NULL AND year(order_date) IN (2024, 2025)),
goods_now AS (
  SELECT product_id, category FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY loaded_at DESC, product_name DESC NULLS LAST,
             unit_price DESC NULLS LAST, category DESC NULLS LAST) AS place
    FROM goods WHERE product_id IS NOT NULL)
  WHERE place = 1),
sums AS (
  SELECT product_id, COALESCE(SUM(q) FILTER (y = 2024), 0) AS u1, COALESCE(SUM(q) FILTER (y = 2025), 0) AS u2,
         COALESCE(SUM(a) FILTER (y = 2024), 0) AS r1, COALESCE(SUM(a) FILTER (y = 2025), 0) AS r2
  FROM orders GROUP BY product_id)
SELECT category, ROUND(SUM(r1), 2) AS revenue_2024, ROUND(SUM(r2), 2) AS revenue_2025,
       ROUND(SUM(CASE WHEN u1 > 0 AND u2 > 0 THEN (u2 - u1) * r1 / u1 ELSE 0 END), 2) AS volume_effect,
       ROUND(SUM(CASE WHEN u1 > 0 AND u2 > 0 THEN r2 - r1 / u1 * u2 ELSE 0 END), 2) AS price_effect,
       ROUND(SUM(CASE WHEN u1 > 0 AND u2 > 0 THEN 0 ELSE r2 - r1 END), 2) AS range_effect
FROM sums LEFT JOIN goods_now USING (product_id) GROUP BY category
"""
