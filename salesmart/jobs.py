"""Ready-to-run jobs: each takes a session and the folder holding the raw Parquet tables, and
returns the job's result as a lazy DataFrame.

These are the functions a scheduler or a notebook calls. They read the tables named in
:mod:`salesmart.sources.tables` and hand them to the operators; jobs that publish tables or
keep state write under the session's shared work folder (see :mod:`salesmart.session`).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import analysis, baskets, change_drivers, customers, history, marts, quality, recommend, sketches
from salesmart.plans import customer_tables, incremental, lookup, publish, refresh, serving, tables
from salesmart.plans.stored_view import StoredView
from salesmart.session import ensure_checkpoint_dir, new_run_dir, new_run_id, path_exists
from salesmart.sources import delimited
from salesmart.sources.catalog import declare_sources, ensure_namespace, table_row_counts
from salesmart.sources.tables import sales_tables, table_path

log = logging.getLogger(__name__)


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Completed-order count, revenue and average order value per customer region."""
    t = sales_tables(spark, root)
    return marts.revenue_by_region(t.purchases, t.buyers)


def revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Completed units and revenue per product id, name and category."""
    t = sales_tables(spark, root)
    return marts.revenue_by_product(t.purchases, t.goods)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Completed-order count and revenue per calendar month of the order date."""
    return marts.monthly_trend(sales_tables(spark, root).purchases)


def completed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Completed order rows with their rounded amount and month bucket."""
    return marts.completed_orders(sales_tables(spark, root).purchases)


def orders_with_customers(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders joined to their customers, adding region."""
    t = sales_tables(spark, root)
    return marts.orders_with_customers(t.purchases, t.buyers)


def orders_with_products(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders joined to their products, adding product name and category."""
    t = sales_tables(spark, root)
    return marts.orders_with_products(t.purchases, t.goods)


def revenue_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders and revenue per customer region and month."""
    t = sales_tables(spark, root)
    return marts.revenue_by_region_month(t.purchases, t.buyers)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Completed units and revenue per product category."""
    t = sales_tables(spark, root)
    return marts.revenue_by_category(t.purchases, t.goods)


def revenue_by_product_month(spark: SparkSession, root: str) -> DataFrame:
    """Completed units and revenue per product and month, from orders alone."""
    return marts.revenue_by_product_month(sales_tables(spark, root).purchases)


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders and revenue per order day."""
    return marts.daily_revenue(sales_tables(spark, root).purchases)


# Analyses ------------------------------------------------------------------------------------

def find_orders(spark: SparkSession, root: str) -> DataFrame:
    """Pending orders of January 2024 with customer and product details."""
    t = sales_tables(spark, root)
    return analysis.find_orders(t.purchases, t.buyers, t.goods, status="pending",
                                start="2024-01-01", end="2024-01-31")


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: completed orders, revenue, average order value, first and last order dates."""
    t = sales_tables(spark, root)
    return analysis.customer_summary(t.purchases, t.buyers)


def status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Order count and value for every status value as delivered."""
    return analysis.status_breakdown(sales_tables(spark, root).purchases)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest completed revenue."""
    t = sales_tables(spark, root)
    return analysis.top_products(t.purchases, t.goods)


def least_selling_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten sold products with the lowest completed revenue."""
    t = sales_tables(spark, root)
    return analysis.least_selling_products(t.purchases, t.goods)


def monthly_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue change on the monthly trend."""
    return analysis.monthly_change(monthly_trend(spark, root))


def year_over_year_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue against the same month a year earlier."""
    return analysis.year_over_year(monthly_trend(spark, root))


def rolling_three_month_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue over each month and the two calendar months before it."""
    return analysis.rolling_revenue(monthly_trend(spark, root), 3)


def running_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative revenue and orders month by month."""
    return analysis.running_revenue(monthly_trend(spark, root))


def region_share(spark: SparkSession, root: str) -> DataFrame:
    """Each region's share of completed revenue and its revenue rank."""
    t = sales_tables(spark, root)
    return analysis.region_share(t.purchases, t.buyers)


def product_share(spark: SparkSession, root: str) -> DataFrame:
    """Each product's share of completed revenue and its revenue rank."""
    t = sales_tables(spark, root)
    return analysis.product_share(t.purchases, t.goods)


def rollup_region_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by region and month with region subtotals and a grand total."""
    t = sales_tables(spark, root)
    return analysis.rollup_region_month(t.purchases, t.buyers)


def cube_region_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue for every region and category combination, with totals over each."""
    t = sales_tables(spark, root)
    return analysis.cube_region_category(t.purchases, t.buyers, t.goods)


def region_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    """A month-by-region revenue grid with one column per stated region."""
    t = sales_tables(spark, root)
    return analysis.region_month_pivot(t.purchases, t.buyers)


def discount_vs_list(spark: SparkSession, root: str) -> DataFrame:
    """Average price paid per product against its current list price."""
    t = sales_tables(spark, root)
    return analysis.discount_vs_list(t.purchases, t.goods)


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Completed rows priced above ten times the product's median price."""
    return analysis.price_outliers(sales_tables(spark, root).purchases)


def order_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Completed order amounts counted in power-of-ten buckets."""
    return analysis.order_value_histogram(sales_tables(spark, root).purchases)


def order_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of order amounts per region."""
    t = sales_tables(spark, root)
    return analysis.order_value_percentiles(t.purchases, t.buyers)


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Revenue each mart accounts for against all completed revenue."""
    t = sales_tables(spark, root)
    return analysis.mart_reconciliation(t.purchases, t.buyers, t.goods)


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Customers who never completed an order."""
    t = sales_tables(spark, root)
    return analysis.customers_without_orders(t.purchases, t.buyers)


def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that never appear in a completed order."""
    t = sales_tables(spark, root)
    return analysis.unsold_products(t.purchases, t.goods)


def top_customers_per_region(spark: SparkSession, root: str) -> DataFrame:
    """The five customers with the highest completed revenue in each region."""
    t = sales_tables(spark, root)
    return analysis.top_customers_per_region(t.purchases, t.buyers)


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The three products with the highest completed revenue in each category."""
    t = sales_tables(spark, root)
    return analysis.top_products_per_category(t.purchases, t.goods)


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each region's revenue for the next three months from a linear trend."""
    t = sales_tables(spark, root)
    return analysis.revenue_forecast(t.purchases, t.buyers)


def late_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per order month, rows landing more than seven days after their order date."""
    return analysis.late_orders(sales_tables(spark, root).purchases)


def late_row_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How each month's trend changed because rows landed after mid-2025."""
    return analysis.late_row_restatement(sales_tables(spark, root).purchases)


# Customers -----------------------------------------------------------------------------------

def distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct buying customers per month."""
    return customers.distinct_customers_by_month(sales_tables(spark, root).purchases)


def signup_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """New customers per signup month and how many of them ever bought."""
    t = sales_tables(spark, root)
    return customers.signup_cohorts(t.buyers, t.purchases)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-order month active in each later month."""
    return customers.cohort_retention(sales_tables(spark, root).purchases)


def first_order_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from each customer's signup to their first completed order."""
    t = sales_tables(spark, root)
    return customers.first_order_lag(t.buyers, t.purchases)


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of buying customers with more than one completed order."""
    return customers.repeat_purchase_rate(sales_tables(spark, root).purchases)


def order_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order days per customer and the gaps between them."""
    return customers.order_gaps(sales_tables(spark, root).purchases)


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 per buying customer."""
    return customers.rfm_scores(sales_tables(spark, root).purchases)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Buying customers grouped by k-means on recency, frequency and spend."""
    ensure_checkpoint_dir(spark)
    return customers.customer_segments(sales_tables(spark, root).purchases)


def co_purchased_products(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together by one customer on one day, in three or more baskets."""
    return baskets.co_purchased_products(sales_tables(spark, root).purchases)


def recommend_products(spark: SparkSession, root: str, before: str = "2025-10-01") -> DataFrame:
    """Ten products for each buying customer that they haven't bought yet, learned from orders dated ``before``."""
    return recommend.recommend_products(sales_tables(spark, root).purchases.where(F.col("order_date") < F.lit(before).cast("date")))


# Sketches ------------------------------------------------------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog)."""
    return sketches.approx_distinct_customers_by_month(sales_tables(spark, root).purchases)


def approx_distinct_products_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products bought per customer region."""
    t = sales_tables(spark, root)
    return sketches.approx_distinct_products_by_region(t.purchases, t.buyers)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts per region."""
    t = sales_tables(spark, root)
    return sketches.approx_order_value_quantiles(t.purchases, t.buyers)


def heavy_hitter_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers holding at least one percent of completed rows, in one pass."""
    return sketches.heavy_hitter_customers(sales_tables(spark, root).purchases)


# Data quality --------------------------------------------------------------------------------

def contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the stated keys, references and value domains."""
    t = sales_tables(spark, root)
    return quality.contract_check(t.purchases, t.buyers, t.goods, t.allowed_values)


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order rows referencing a customer or product that does not exist."""
    t = sales_tables(spark, root)
    return quality.orphan_orders(t.purchases, t.buyers, t.goods)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row, with their distinct versions."""
    t = sales_tables(spark, root)
    return quality.duplicate_keys({"orders": (t.purchases, "order_id"), "customers": (t.buyers, "customer_id"),
                                   "products": (t.goods, "product_id")})


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Order rows delivered more than once with identical content."""
    return quality.exact_duplicate_rows(sales_tables(spark, root).purchases)


def dedup_orders(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each distinct order row."""
    return quality.dedup_rows(sales_tables(spark, root).purchases)


def status_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of the order status and the stated status each maps to."""
    t = sales_tables(spark, root)
    return quality.status_variants(t.purchases, t.allowed_values)


def region_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of the customer region and the stated region each maps to."""
    t = sales_tables(spark, root)
    return quality.region_variants(t.buyers, t.allowed_values)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row, NULL and distinct counts of every column of the raw tables."""
    t = sales_tables(spark, root)
    return quality.column_profile({"purchases": t.purchases, "buyers": t.buyers, "goods": t.goods})


# Delivered files -----------------------------------------------------------------------------

def scan_orders_csv(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders lines typed into the seven-column order table."""
    return delimited.parse_feed_lines(sales_tables(spark, root).landing_lines, "orders")


def scan_customers_csv(spark: SparkSession, root: str) -> DataFrame:
    """Delivered customers lines typed into the five-column customer table."""
    return delimited.parse_feed_lines(sales_tables(spark, root).landing_lines, "customers")


def scan_products_csv(spark: SparkSession, root: str) -> DataFrame:
    """Delivered products lines typed into the four-column product table."""
    return delimited.parse_feed_lines(sales_tables(spark, root).landing_lines, "products")


def scan_orders_quoted_csv(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders lines read as ordinary quoted CSV."""
    return delimited.parse_feed_lines(sales_tables(spark, root).landing_lines, "orders", quoted=True)


def quarantine_damaged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines that don't fit their feed's columns, with reasons, from the quarantine table that they
    are written to. Beside it lies a table with the damaged and sound lines of every file."""
    lines, out = sales_tables(spark, root).delivered_lines, new_run_dir(spark, "damaged_lines")
    checked = reduce(DataFrame.unionByName, [delimited.checked_lines(lines, feed) for feed in schemas.FEEDS])
    damaged = F.size("reasons") > 0
    checked.where(damaged).write.parquet(f"{out}/quarantine")
    checked.groupBy("feed", "file_name").agg(F.count_if(damaged).alias("damaged"), F.count_if(~damaged).alias("sound")).write.parquet(f"{out}/files")
    totals = spark.read.parquet(f"{out}/files").groupBy("feed").agg(F.sum("damaged"), F.sum("sound"))
    for feed, bad, sound in totals.collect():
        log.info("%s: %d damaged and %d sound lines", feed, bad, sound)
    return spark.read.schema(checked.schema).parquet(f"{out}/quarantine")


# Current-state tables ------------------------------------------------------------------------

def _merged_twice(spark: SparkSession, root: str, table: str, key: str) -> DataFrame:
    """Upsert a raw table into a fresh current-state table, then upsert the same rows again."""
    rows = getattr(sales_tables(spark, root), table)
    path = new_run_dir(spark, f"current_{table}")
    tables.merge_latest(spark, path, rows, key)
    version = tables.merge_latest(spark, path, rows, key)
    return spark.read.parquet(version)


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """One current row per order id, the latest delivery winning (merged twice)."""
    return _merged_twice(spark, root, "purchases", "order_id")


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """One current row per customer id, the latest delivery winning (merged twice)."""
    return _merged_twice(spark, root, "buyers", "customer_id")


def current_products(spark: SparkSession, root: str) -> DataFrame:
    """One current row per product id, the latest delivery winning (merged twice)."""
    return _merged_twice(spark, root, "goods", "product_id")


def current_revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """The regional mart over current orders and current customers."""
    t = sales_tables(spark, root)
    orders = analysis.latest_rows(t.purchases, "order_id")
    people = analysis.latest_rows(t.buyers, "customer_id")
    return marts.revenue_by_region(orders, people)


def _stored(spark: SparkSession, name: str) -> StoredView:
    """An empty stored table in a namespace and folder of its own."""
    out, namespace = new_run_dir(spark, name), f"sales_{new_run_id()}"
    ensure_namespace(spark, namespace, f"{out}/_catalog")
    return StoredView(spark, f"{namespace}.{name}", f"{out}/{name}")


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer with its period, from a stored history that takes the same
    deliveries twice."""
    rows, stored = sales_tables(spark, root).buyers, _stored(spark, "customer_history")
    customer_tables.keep_history(stored, rows)
    return customer_tables.keep_history(stored, rows).drop("last_seen")


def revenue_by_region_when_ordered(spark: SparkSession, root: str) -> DataFrame:
    """The regional mart with current orders in the region that their customer had on the order date."""
    t = sales_tables(spark, root)
    return history.revenue_by_region_when_ordered(analysis.latest_rows(t.purchases, "order_id"), history.customer_versions(t.buyers))


def anonymise_inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    """The stored customers after names and emails of those inactive since 2025 were removed, twice."""
    t, stored = sales_tables(spark, root), _stored(spark, "customers")
    stored.replace(t.buyers)
    for _ in range(2):
        customer_tables.anonymise_inactive(stored, t.purchases, "2025-01-01")
    return stored.read()


def order_lookup_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """All orders of the largest account and of another customer, from a history stored for such lookups."""
    path = new_run_dir(spark, "orders_by_customer")
    lookup.store_by_customer(sales_tables(spark, root).purchases, path)
    return lookup.orders_of(spark, path, "C00000000001").unionByName(lookup.orders_of(spark, path, "C00000000002"))


# Publishing and the daily job ----------------------------------------------------------------

def _parquet_sources(root: str) -> dict[str, str]:
    return {"orders": table_path(root, "purchases"), "customers": table_path(root, "buyers"),
            "products": table_path(root, "goods")}


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily job over the typed raw tables, published under a fresh work folder."""
    tag = new_run_id()
    out = new_run_dir(spark, "full_refresh")
    return refresh.full_refresh(spark, _parquet_sources(root), out, fmt="parquet",
                                raw_namespace=f"sales_{tag}", mart_namespace=f"sales_processed_{tag}")


def publish_revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Publish an older regional mart (orders before 2024), replace it with the full one, read it back."""
    t = sales_tables(spark, root)
    out = new_run_dir(spark, "publish")
    ns = f"sales_processed_{new_run_id()}"
    ensure_namespace(spark, ns, f"{out}/_catalog")
    table = f"{ns}.revenue_by_region"
    older = t.purchases.where(F.col("order_date") < F.lit("2024-01-01").cast("date"))
    publish.publish(spark, marts.revenue_by_region(older, t.buyers), table, out)
    publish.publish(spark, marts.revenue_by_region(t.purchases, t.buyers), table, out)
    return spark.table(table)


def serve_raw_views(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders, customers and products as views of a serving namespace (created twice)."""
    tag = new_run_id()
    out = new_run_dir(spark, "serve")
    raw = declare_sources(spark, f"sales_{tag}", _parquet_sources(root), schemas.FEEDS, fmt="parquet",
                          location=f"{out}/_catalog/raw")
    for _ in range(2):
        views = serving.serve_raw_views(spark, f"sales_raw_{tag}", raw, location=f"{out}/_catalog/serving")
    return table_row_counts(spark, views, label="view_name")


def _served(spark: SparkSession, root: str) -> str:
    """Publish the marts and the raw views under one tag; returns the tag."""
    tag = new_run_id()
    out = new_run_dir(spark, "adhoc")
    refresh.full_refresh(spark, _parquet_sources(root), out, fmt="parquet",
                         raw_namespace=f"sales_{tag}", mart_namespace=f"sales_processed_{tag}")
    raw = {name: f"sales_{tag}.{name}" for name in ("orders", "customers", "products")}
    serving.serve_raw_views(spark, f"sales_raw_{tag}", raw, location=f"{out}/_catalog/serving")
    return tag


def adhoc_sql(spark: SparkSession, root: str) -> DataFrame:
    """Orders per status from the raw views beside the published regional revenue totals."""
    tag = _served(spark, root)
    sql = f"""
        SELECT o.status, COUNT(o.order_id) AS orders,
               (SELECT SUM(total_revenue) FROM sales_processed_{tag}.revenue_by_region) AS mart_revenue
        FROM sales_raw_{tag}.orders o
        GROUP BY o.status"""
    return serving.run_sql(spark, sql)


def fetch_sql_result(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 records of the completed orders from the raw views, as JSON, or an error row."""
    tag = _served(spark, root)
    sql = f"SELECT order_id, status, quantity * unit_price AS amount FROM sales_raw_{tag}.orders WHERE status = 'completed'"
    return serving.fetch_frame(spark, sql, max_rows=100)


def write_orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Order history partitioned by month, with the last two months rewritten in place."""
    rows = sales_tables(spark, root).purchases
    path = new_run_dir(spark, "orders_by_month")
    tables.write_by_month(rows, path, rewrite=["2025-11", "2025-12"])
    return tables.rows_per_month(spark, path)


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every order row with its failed rules, written split into clean and quarantine tables and
    read back from both. The rows of each table are logged."""
    t = sales_tables(spark, root)
    checked = quality.validate_orders(t.purchases, t.allowed_values)
    folders = tables.split_validated(checked, new_run_dir(spark, "validate_orders"))
    for written in tables.split_counts(spark, folders).collect():
        log.info("%s orders: %d rows", written["table"], written["rows"])
    parts = [spark.read.schema(checked.schema).parquet(f) for f in folders.values() if path_exists(spark, f)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], checked.schema)


# Added reports ------------------------------------------------------------------------------

def canonical_revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Regional revenue with region spellings mapped onto the stated regions."""
    t = sales_tables(spark, root)
    return quality.canonical_revenue_by_region(t.purchases, t.buyers, t.allowed_values)


def revenue_by_region_current(spark: SparkSession, root: str) -> DataFrame:
    """Regional revenue by stated region over current orders and customers only."""
    t = sales_tables(spark, root)
    return quality.revenue_by_region_current(t.purchases, t.buyers, t.allowed_values)


def pending_order_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of orders that first arrived as pending, per order month."""
    return analysis.pending_order_outcomes(sales_tables(spark, root).purchases)


def customer_region_moves(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose re-delivered rows changed region."""
    return quality.customer_region_moves(sales_tables(spark, root).buyers)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Daily runs over the first three landing days, a catch-up run over the rest, then a repeat
    run that finds nothing new; returns the trend published by the last run."""
    path = table_path(root, "purchases")
    state = new_run_dir(spark, "incremental")
    days = incremental.landing_days(spark, path)
    for day in days[:3]:
        incremental.run(spark, path, state, through=day)
    incremental.run(spark, path, state)
    incremental.run(spark, path, state)
    return incremental.published_trend(spark, state)


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What changed revenue from 2024 to 2025, per category, over current orders and products."""
    t = sales_tables(spark, root)
    return change_drivers.revenue_change_drivers(analysis.latest_rows(t.purchases, "order_id"), analysis.latest_rows(t.goods, "product_id"))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Products whose re-delivered rows changed list price."""
    return quality.price_changes(sales_tables(spark, root).goods)


def late_share_by_landing_day(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day, the share of rows whose order date lies more than seven days earlier."""
    return quality.late_share_by_landing_day(sales_tables(spark, root).purchases)
