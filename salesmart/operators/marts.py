"""Revenue marts over completed orders.

Every mart starts from the completed rows of the order fact (status exactly 'completed') and
measures ``amount = quantity × unit_price`` with the order's own price. Rounding is applied
once, after aggregating.

Marts that need a dimension attribute (region, product name, category) aggregate the fact by
the join key first and join the much smaller per-key partial sums to the dimension. Sums and
counts distribute over the join, so the result equals joining every order row — a key held by
k dimension rows still counts k times — while the shuffle carries one row per key instead of
one per order, and a hot key (one reseller placing a large share of all orders) is folded by
map-side partial aggregation before any exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import (
    is_completed,
    money,
    month_of,
    order_amount,
    safe_ratio,
    total_orders,
    total_revenue,
    units_sold,
)

ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "unit_price", "order_date", "status"]


def completed(orders: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'completed'."""
    return orders.where(is_completed())


def with_status(orders: DataFrame, status: str) -> DataFrame:
    """Rows whose status equals ``status`` exactly."""
    return orders.where(F.col("status") == F.lit(status))


def completed_orders(orders: DataFrame) -> DataFrame:
    """Completed order rows with rounded ``order_value`` and ``month`` bucket; the base of all marts."""
    return completed(orders).select(
        *ORDER_COLUMNS,
        money(order_amount()).alias("order_value"),
        month_of("order_date").alias("month"),
    )


def with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner equi-join of order rows to customer rows on ``customer_id``, adding ``region``."""
    return orders.join(customers.select("customer_id", "region"), "customer_id", "inner")


def with_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Inner equi-join of order rows to product rows on ``product_id``, adding name and category
    (the product's list price is not carried: revenue always uses the order's price)."""
    return orders.join(products.select("product_id", "product_name", "category"), "product_id", "inner")


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed orders paired with every customer row of equal id, adding ``region``."""
    return with_customers(completed(orders).select(*ORDER_COLUMNS), customers).select(*ORDER_COLUMNS, "region")


def orders_with_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Completed orders paired with every product row of equal id, adding name and category."""
    return (with_products(completed(orders).select(*ORDER_COLUMNS), products)
            .select(*ORDER_COLUMNS, "product_name", "category"))


def partial_sums(orders: DataFrame, join_key: str, *extra: str) -> DataFrame:
    """Partial measures of completed rows per (join key, *extra): order count, revenue, amount
    count and units. Rows with a NULL join key are dropped, since they cannot match a
    dimension row; NULL in an extra group column is a group of its own.
    """
    rows = completed(orders).where(F.col(join_key).isNotNull())
    amount = order_amount()
    return rows.groupBy(join_key, *extra).agg(
        F.count("order_id").alias("n_orders"),
        F.sum(amount).alias("revenue"),
        F.count(amount).alias("n_amounts"),
        F.sum("quantity").alias("units"),
    )


def _rollup_partials(partials: DataFrame, *groups: str) -> DataFrame:
    return partials.groupBy(*groups).agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("n_amounts").alias("n_amounts"),
        F.sum("units").alias("units"),
    )


def region_partials(orders: DataFrame, customers: DataFrame, *extra: str) -> DataFrame:
    """Partial measures per (region, *extra) over completed orders joined to customers."""
    per_customer = partial_sums(orders, "customer_id", *extra)
    pairs = per_customer.join(customers.select("customer_id", "region"), "customer_id", "inner")
    return _rollup_partials(pairs, "region", *extra)


def product_partials(orders: DataFrame, products: DataFrame, *groups: str) -> DataFrame:
    """Partial measures per product attribute groups over completed orders joined to products."""
    per_product = partial_sums(orders, "product_id")
    pairs = per_product.join(products.select("product_id", "product_name", "category"), "product_id", "inner")
    return _rollup_partials(pairs, *groups)


def revenue_by_region(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed-order count, revenue and average order value per customer region."""
    return region_partials(orders, customers).select(
        "region",
        F.col("n_orders").alias("total_orders"),
        money("revenue").alias("total_revenue"),
        money(safe_ratio("revenue", "n_amounts")).alias("avg_order_value"),
    )


def revenue_by_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Completed units and revenue per (product id, name, category)."""
    return product_partials(orders, products, "product_id", "product_name", "category").select(
        "product_id", "product_name", "category",
        F.col("units").alias("units_sold"),
        money("revenue").alias("total_revenue"),
    )


def revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Completed units and revenue per product category, taken verbatim."""
    return product_partials(orders, products, "category").select(
        "category", F.col("units").alias("units_sold"), money("revenue").alias("total_revenue"))


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Completed-order count and revenue per calendar month of the order date (no join)."""
    return (completed(orders).groupBy(month_of("order_date").alias("month"))
            .agg(total_orders().alias("total_orders"), total_revenue().alias("total_revenue")))


def revenue_by_region_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed orders and revenue per (customer region, order month)."""
    monthly = completed(orders).withColumn("month", month_of("order_date"))
    return region_partials(monthly, customers, "month").select(
        "region", "month", F.col("n_orders").alias("total_orders"), money("revenue").alias("total_revenue"))


def revenue_by_product_month(orders: DataFrame) -> DataFrame:
    """Completed units and revenue per (product id, month), from orders alone."""
    return (completed(orders)
            .groupBy("product_id", month_of("order_date").alias("month"))
            .agg(units_sold().alias("units_sold"), total_revenue().alias("total_revenue")))


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per order day."""
    return (completed(orders).groupBy("order_date")
            .agg(total_orders().alias("total_orders"), total_revenue().alias("total_revenue")))


def mart_base(orders: DataFrame) -> DataFrame:
    """Partial measures of completed orders per customer, per product and per month, from one scan.

    ``level`` says which of the three keys a row belongs to. Sums are formed before the shuffle, which
    so carries one row per key and task, however many orders there are."""
    amount = order_amount()
    keys = ["customer_id", "product_id", "month"]
    sums = (completed(orders).withColumn("month", month_of("order_date"))
            .groupingSets([[k] for k in keys], *keys)
            .agg(F.grouping_id().alias("__gid"), F.count("order_id").alias("n_orders"), F.sum(amount).alias("revenue"),
                 F.count(amount).alias("n_amounts"), F.sum("quantity").alias("units"), F.count("quantity").alias("n_units")))
    # The grouping id has a bit for every key that a row is summed over.
    level = F.element_at(F.create_map(*[F.lit(x) for pair in zip((3, 5, 6), keys) for x in pair]), F.col("__gid").cast("int"))
    return sums.withColumn("level", level).drop("__gid")


def base_level(base: DataFrame, key: str) -> DataFrame:
    """The rows of :func:`mart_base` that belong to one key."""
    return base.where(F.col("level") == key)


def in_published_order(mart: str, df: DataFrame) -> DataFrame:
    """Order a mart as it is published: revenue marts highest revenue first, the trend by month."""
    if mart == "monthly_trend":
        return df.orderBy(F.asc_nulls_first("month"))
    keys = ["region"] if mart == "revenue_by_region" else ["product_id", "product_name", "category"]
    return df.orderBy(F.desc_nulls_last("total_revenue"), *[F.asc_nulls_first(k) for k in keys])


# Reference SQL (DuckDB dialect) stating what each mart returns, row for row.
COMPLETED_ORDERS_SQL = """
SELECT order_id, customer_id, product_id, quantity, unit_price, order_date, status,
       ROUND(quantity * unit_price, 2) AS order_value,
       strftime(order_date, '%Y-%m') AS month
FROM purchases WHERE status = 'completed'
"""

ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.unit_price, o.order_date, o.status, c.region
FROM purchases o JOIN buyers c ON o.customer_id = c.customer_id
WHERE o.status = 'completed'
"""

ORDERS_WITH_PRODUCTS_SQL = """
SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.unit_price, o.order_date, o.status,
       p.product_name, p.category
FROM purchases o JOIN goods p ON o.product_id = p.product_id
WHERE o.status = 'completed'
"""

REVENUE_BY_PRODUCT_MONTH_SQL = """
SELECT product_id, strftime(order_date, '%Y-%m') AS month,
       CAST(SUM(quantity) AS BIGINT) AS units_sold,
       ROUND(SUM(quantity * unit_price), 2) AS total_revenue
FROM purchases WHERE status = 'completed'
GROUP BY 1, 2
"""

DAILY_REVENUE_SQL = """
SELECT order_date, COUNT(order_id) AS total_orders,
       ROUND(SUM(quantity * unit_price), 2) AS total_revenue
FROM purchases WHERE status = 'completed'
GROUP BY 1
"""
