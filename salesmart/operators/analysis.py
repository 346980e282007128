"""Order, customer and product analyses on top of the revenue marts.

These answer the usual questions asked of the marts and raw tables: order lookups, per-customer
summaries, status breakdowns, rankings, shares, subtotals, pivots, percentiles and
reconciliations. All are lazy compositions of built-in operators; anything that would rank a
whole table in one task goes through :mod:`salesmart.operators.ranking` instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import (
    money,
    month_from_index,
    month_index,
    month_of,
    order_amount,
    ratio4,
    safe_ratio,
    utc_day,
)
from salesmart.operators import marts, ranking
from salesmart.session import materialize

# The regions a customer is meant to have, in the order of the pivot's columns.
STATED_REGIONS = ["North", "South", "East", "West"]

# Rows landed before this instant make up the "as of" trend of the restatement report.
RESTATEMENT_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def find_orders(orders: DataFrame, customers: DataFrame, products: DataFrame, status: str | None = None,
                customer_id: str | None = None, start=None, end=None) -> DataFrame:
    """Orders filtered by optional exact status, customer and inclusive date range, with customer
    name and region, product name and rounded ``order_value``. Orders without a matching customer
    or product stay, with NULL details; k matching dimension rows give k rows."""
    rows = orders
    if status is not None:
        rows = marts.with_status(rows, status)
    if customer_id is not None:
        rows = rows.where(F.col("customer_id") == F.lit(customer_id))
    if start is not None:
        rows = rows.where(F.col("order_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("order_date") <= F.lit(end).cast("date"))
    rows = rows.select(*marts.ORDER_COLUMNS)
    out = (rows.join(customers.select("customer_id", "name", "region"), "customer_id", "left")
           .join(products.select("product_id", "product_name"), "product_id", "left"))
    return out.select(*marts.ORDER_COLUMNS, "name", "region", "product_name",
                      money(order_amount()).alias("order_value"))


def customer_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per distinct (customer_id, name, region, signup_date) of the customer table with
    completed order count, revenue, average order value and first/last order dates; customers
    without completed orders get 0, 0 and NULLs."""
    rows = marts.completed(orders).where(F.col("customer_id").isNotNull())
    amount = order_amount()
    per_customer = rows.groupBy("customer_id").agg(
        F.count("order_id").alias("n_orders"),
        F.sum(amount).alias("revenue"),
        F.count(amount).alias("n_amounts"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    people = (customers.where(F.col("customer_id").isNotNull())
              .select("customer_id", "name", "region", "signup_date").distinct())
    out = people.join(per_customer, "customer_id", "left")
    return out.select(
        "customer_id", "name", "region", "signup_date",
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(money("revenue"), F.lit(0.0)).alias("total_revenue"),
        money(safe_ratio("revenue", "n_amounts")).alias("avg_order_value"),
        "first_order_date", "last_order_date",
    )


def status_breakdown(orders: DataFrame) -> DataFrame:
    """Order count and value for every status value exactly as delivered (NULL one row)."""
    return orders.groupBy("status").agg(
        F.count("order_id").alias("total_orders"), money(F.sum(order_amount())).alias("total_value"))


def top_n(mart: DataFrame, measure: str, keys: list[str], n: int = 10, ascending: bool = False) -> DataFrame:
    """The first ``n`` rows of a mart by one measure, ties broken by the keys (NULLs first),
    numbered 1..n in ``rank``. Spark plans this as a distributed top-k (no full sort)."""
    order = [F.asc_nulls_last(measure) if ascending else F.desc_nulls_last(measure)]
    order += [F.asc_nulls_first(k) for k in keys]
    top = mart.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *mart.columns)


def top_products(orders: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The products with the highest completed revenue."""
    mart = marts.revenue_by_product(orders, products)
    return top_n(mart, "total_revenue", ["product_id", "product_name", "category"], n)


def least_selling_products(orders: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The sold products with the lowest completed revenue (NULL revenue not considered)."""
    mart = marts.revenue_by_product(orders, products).where(F.col("total_revenue").isNotNull())
    return top_n(mart, "total_revenue", ["product_id", "product_name", "category"], n, ascending=True)


def _month_shift(trend: DataFrame, months: int, value: str, out: str) -> DataFrame:
    """``value`` of the trend row ``months`` calendar months earlier, keyed by the later month."""
    return (trend.where(F.col("month").isNotNull())
            .select(month_from_index(month_index("month") + months).alias("month"), F.col(value).alias(out)))


def monthly_change(trend: DataFrame) -> DataFrame:
    """Adds ``prev_revenue`` (the calendar month just before, NULL if absent) and ``revenue_change``."""
    # One row per calendar month, so a single ordered window is cheap and the fact is read once.
    w = Window.orderBy("month")
    adjacent = month_index(F.lag("month").over(w)) + 1 == month_index("month")
    out = trend.withColumn("prev_revenue", F.when(adjacent, F.lag("total_revenue").over(w)))
    return out.select("month", "total_orders", "total_revenue", "prev_revenue",
                      money(F.col("total_revenue") - F.col("prev_revenue")).alias("revenue_change"))


def year_over_year(trend: DataFrame) -> DataFrame:
    """Each month's revenue against the same month a year earlier."""
    prior = _month_shift(trend, 12, "total_revenue", "prior_year_revenue")
    out = trend.where(F.col("month").isNotNull()).join(prior, "month", "left")
    growth = F.when(F.col("prior_year_revenue") != 0,
                    (F.col("total_revenue") - F.col("prior_year_revenue")) / F.col("prior_year_revenue"))
    return out.select("month", "total_revenue", "prior_year_revenue", ratio4(growth).alias("yoy_growth"))


def rolling_revenue(trend: DataFrame, months: int = 3) -> DataFrame:
    """Revenue over each trend month and the ``months - 1`` calendar months before it.

    Each month's revenue is sent to the months it contributes to and summed there, so no window
    over the whole series is needed."""
    base = trend.where(F.col("month").isNotNull())
    spread = base.select(F.explode(F.sequence(month_index("month"), month_index("month") + months - 1)).alias("idx"),
                         "total_revenue")
    sums = spread.groupBy(month_from_index("idx").alias("month")).agg(F.sum("total_revenue").alias("rolling"))
    out = base.join(sums, "month", "left")
    return out.select("month", "total_revenue", money(F.coalesce("rolling", F.lit(0.0))).alias("rolling_revenue"))


def running_revenue(trend: DataFrame) -> DataFrame:
    """Cumulative revenue and orders month by month.

    The input has one row per calendar month (a few dozen rows a year), so a single ordered
    window over it is cheap."""
    base = trend.where(F.col("month").isNotNull())
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return base.select("month", "total_revenue",
                       F.sum("total_orders").over(w).cast("long").alias("cumulative_orders"),
                       money(F.sum("total_revenue").over(w)).alias("cumulative_revenue"))


def with_revenue_share(mart: DataFrame, revenue: str = "total_revenue") -> DataFrame:
    """Adds ``revenue_share`` of the non-NULL total (4 places) and ``revenue_rank`` (1 + rows with
    strictly greater revenue; NULL revenues rank after all others, sharing one rank).

    The total is a scalar subquery and the rank is counted with the distributed ranking helper,
    so no step needs the whole mart in one task."""
    # The mart is read by the rank, the total and the count: materialise it once so the fact is
    # aggregated a single time.
    mart = materialize(mart)
    total = mart.agg(F.sum(revenue)).scalar()
    nonnull = mart.agg(F.count(revenue)).scalar()
    ranked = ranking.count_strictly_below(mart, revenue, "__greater", above=True, checkpoint=False)
    share = F.when(total != 0, F.col(revenue) / total)
    rank = F.when(F.col(revenue).isNull(), nonnull + 1).otherwise(F.col("__greater") + 1)
    return ranked.select(*mart.columns, ratio4(share).alias("revenue_share"), rank.cast("int").alias("revenue_rank"))


def region_share(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return with_revenue_share(marts.revenue_by_region(orders, customers))


def product_share(orders: DataFrame, products: DataFrame) -> DataFrame:
    return with_revenue_share(marts.revenue_by_product(orders, products))


def _level(grouping: str, names: dict[int, str]) -> Column:
    expr = None
    for gid, name in names.items():
        expr = (F.when(F.col(grouping) == gid, F.lit(name)) if expr is None
                else expr.when(F.col(grouping) == gid, F.lit(name)))
    return expr


def rollup_region_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue by (region, month), region subtotals and a grand total, told apart by ``level``."""
    monthly = marts.completed(orders).withColumn("month", month_of("order_date"))
    per_customer = marts.partial_sums(monthly, "customer_id", "month")
    pairs = per_customer.join(customers.select("customer_id", "region"), "customer_id")
    rolled = pairs.rollup("region", "month").agg(
        F.grouping_id().alias("__gid"), F.sum("n_orders").alias("total_orders"), F.sum("revenue").alias("revenue"))
    return rolled.select(_level("__gid", {0: "region_month", 1: "region", 3: "all"}).alias("level"),
                         "region", "month", "total_orders", money("revenue").alias("total_revenue"))


def cube_region_category(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue for every (region, category) and the totals over each and over both."""
    per_pair = marts.completed(orders).where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()) \
        .groupBy("customer_id", "product_id").agg(F.sum(order_amount()).alias("revenue"))
    joined = (per_pair.join(customers.select("customer_id", "region"), "customer_id")
              .join(products.select("product_id", "category"), "product_id"))
    cubed = joined.cube("region", "category").agg(F.grouping_id().alias("__gid"), F.sum("revenue").alias("revenue"))
    level = _level("__gid", {0: "region_category", 1: "region", 2: "category", 3: "all"})
    return cubed.select(level.alias("level"), "region", "category", money("revenue").alias("total_revenue"))


def region_month_pivot(orders: DataFrame, customers: DataFrame, regions: list[str] = STATED_REGIONS) -> DataFrame:
    """A month-by-region revenue grid with one column per stated region."""
    monthly = marts.completed(orders).withColumn("month", month_of("order_date"))
    per_customer = marts.partial_sums(monthly, "customer_id", "month")
    pairs = (per_customer.join(customers.select("customer_id", "region"), "customer_id")
             .where(F.col("region").isin(regions)))
    grid = pairs.groupBy("month").pivot("region", regions).agg(money(F.sum("revenue")))
    return grid.select("month", *[F.col(r).cast("double").alias(r) for r in regions])


def latest_rows(rows: DataFrame, key: str, order: str = "loaded_at") -> DataFrame:
    """The row with the greatest ``order`` per non-NULL key; ties are broken by the remaining
    columns, so equal rows collapse to one and the choice is deterministic. The max of a struct is
    a combinable aggregate, so a hot key is reduced before the shuffle."""
    others = [c for c in rows.columns if c not in (key, order)]
    best = (rows.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max(F.struct(order, *others)).alias("__best")))
    return best.select(key, *[F.col(f"__best.{c}").alias(c) for c in rows.columns if c != key]).select(*rows.columns)


def discount_vs_list(orders: DataFrame, goods: DataFrame) -> DataFrame:
    """Average price paid per product against its current list price."""
    current = latest_rows(goods, "product_id").select("product_id", F.col("unit_price").alias("list_price"))
    current = current.where(F.col("list_price").isNotNull() & (F.col("list_price") != 0))
    paid = (marts.completed(orders).where(F.col("unit_price").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.avg("unit_price").alias("__avg")))
    out = paid.join(current, "product_id")
    return out.select("product_id", "list_price", money("__avg").alias("avg_paid"),
                      ratio4(F.lit(1.0) - F.col("__avg") / F.col("list_price")).alias("discount"))


def price_outliers(orders: DataFrame, factor: float = 10.0) -> DataFrame:
    """Completed rows whose unit price exceeds ``factor`` × the product's exact median price."""
    rows = marts.completed(orders).where(F.col("product_id").isNotNull())
    prices = rows.where(F.col("unit_price").isNotNull()).select("product_id", "unit_price")
    medians = ranking.median_by(prices, ["product_id"], "unit_price", "median_price")
    out = rows.join(medians, "product_id").where(F.col("unit_price") > F.lit(factor) * F.col("median_price"))
    return out.select("order_id", "product_id", "unit_price", "median_price")


def order_value_histogram(orders: DataFrame) -> DataFrame:
    """Completed order amounts counted in power-of-ten buckets (0 below 1, −1 for negatives)."""
    amount = order_amount()
    rows = marts.completed(orders).select(amount.alias("amount")).where(F.col("amount").isNotNull())
    power = F.pow(F.lit(10.0), F.floor(F.log10("amount")))
    # The logarithm of an amount just below a power of ten can round up to that power.
    low = (F.when(F.col("amount") >= 1, F.when(power > F.col("amount"), power / 10).otherwise(power))
           .when(F.col("amount") >= 0, F.lit(0.0)).otherwise(F.lit(-1.0)))
    return rows.groupBy(low.alias("bucket_low")).agg(F.count(F.lit(1)).alias("orders"), money(F.sum("amount")).alias("total"))


def _region_amounts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Non-NULL completed amounts per customer region with their multiplicity (``copies``),
    repeats and multiplied pairs counted.

    Amounts are counted per (customer, amount) before the join, so the join carries distinct
    values rather than order rows and a reseller's many identical orders collapse map-side."""
    rows = marts.completed(orders).where(F.col("customer_id").isNotNull())
    per_customer = (rows.select("customer_id", order_amount().alias("amount")).where(F.col("amount").isNotNull())
                    .groupBy("customer_id", "amount").agg(F.count(F.lit(1)).alias("copies")))
    return (per_customer.join(customers.select("customer_id", "region"), "customer_id")
            .select("region", "amount", "copies"))


def order_value_percentiles(orders: DataFrame, customers: DataFrame, percents=(50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles of completed order amounts per customer region."""
    values = _region_amounts(orders, customers)
    return ranking.nearest_rank_percentiles(values, ["region"], "amount", percents, weight="copies")


def mart_reconciliation(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue each mart accounts for against all completed revenue, exposing join losses.

    All four totals come from the sums per customer, product and month, materialised once, so the
    fact is scanned a single time."""
    base = materialize(marts.mart_base(orders))
    months = marts.base_level(base, "month")
    completed_total = months.agg(F.sum("revenue").alias("revenue")).select(
        F.lit("completed_orders").alias("source"), "revenue")
    region = (marts.base_level(base, "customer_id").select("customer_id", "revenue").join(customers.select("customer_id"), "customer_id")
              .agg(F.sum("revenue").alias("revenue")).select(F.lit("revenue_by_region").alias("source"), "revenue"))
    product = (marts.base_level(base, "product_id").select("product_id", "revenue").join(products.select("product_id"), "product_id")
               .agg(F.sum("revenue").alias("revenue")).select(F.lit("revenue_by_product").alias("source"), "revenue"))
    trend = (months.agg(F.sum("revenue").alias("revenue"))
             .select(F.lit("monthly_trend").alias("source"), "revenue"))
    allrows = completed_total.unionByName(region).unionByName(product).unionByName(trend)
    overall = months.agg(F.sum("revenue")).scalar()
    return allrows.select("source", money("revenue").alias("total_revenue"),
                          money(overall - F.col("revenue")).alias("revenue_gap"))


def customers_without_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids that no completed order references."""
    buying = marts.completed(orders).select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return ids.join(buying, "customer_id", "left_anti")


def unsold_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids that no completed order references."""
    sold = marts.completed(orders).select("product_id").where(F.col("product_id").isNotNull()).distinct()
    ids = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return ids.join(sold, "product_id", "left_anti")


def top_customers_per_region(orders: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers with the highest completed revenue in each region.

    A row-number filter over a window lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most ``n`` customers per region."""
    per_customer = marts.partial_sums(orders, "customer_id")
    pairs = per_customer.join(customers.select("customer_id", "region"), "customer_id")
    rev = pairs.groupBy("region", "customer_id").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("__rev"))
    w = Window.partitionBy("region").orderBy(F.desc("__rev"), F.asc("customer_id"))
    ranked = rev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("region", F.col("rank").cast("int"), "customer_id", money("__rev").alias("revenue"))


def top_products_per_category(orders: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` products with the highest completed revenue in each category."""
    per_product = marts.partial_sums(orders, "product_id")
    pairs = per_product.join(products.select("product_id", "category"), "product_id")
    rev = pairs.groupBy("category", "product_id").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("__rev"))
    w = Window.partitionBy("category").orderBy(F.desc("__rev"), F.asc("product_id"))
    ranked = rev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("category", F.col("rank").cast("int"), "product_id", money("__rev").alias("revenue"))


def revenue_forecast(orders: DataFrame, customers: DataFrame, first_month: str = "2022-01",
                     months: int = 48, horizon: int = 3) -> DataFrame:
    """Least-squares linear trend of each region's monthly revenue over a fixed window of months
    (absent months count as 0), extrapolated ``horizon`` months ahead.

    Only per-region sums (Σy, Σt·y) are needed, since Σt and Σt² are fixed by the window."""
    start = F.lit(first_month)
    rows = marts.completed(orders)
    rows = rows.withColumn("__t", month_index(month_of("order_date")) - month_index(start))
    rows = rows.where((F.col("__t") >= 0) & (F.col("__t") < months))
    per_customer = rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "__t") \
        .agg(F.sum(order_amount()).alias("y"))
    pairs = per_customer.join(customers.select("customer_id", "region"), "customer_id")
    sums = pairs.groupBy("region").agg(F.coalesce(F.sum("y"), F.lit(0.0)).alias("sy"),
                                       F.coalesce(F.sum(F.col("y") * F.col("__t")), F.lit(0.0)).alias("sty"))
    n = float(months)
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    slope = (F.lit(n) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(n * stt - st * st)
    intercept = (F.col("sy") - slope * F.lit(st)) / F.lit(n)
    fitted = sums.select("region", slope.alias("b"), intercept.alias("a"))
    ahead = fitted.select("region", "a", "b", F.explode(F.sequence(F.lit(months), F.lit(months + horizon - 1))).alias("t"))
    return ahead.select("region", month_from_index(month_index(start) + F.col("t")).alias("month"),
                        money(F.col("a") + F.col("b") * F.col("t")).alias("forecast_revenue"))


def late_orders(orders: DataFrame, days: int = 7) -> DataFrame:
    """Per order month: rows, rows landing more than ``days`` after their order date, their share
    and the largest landing lag."""
    rows = orders.where(F.col("order_date").isNotNull()).select(
        month_of("order_date").alias("month"), F.datediff(utc_day("loaded_at"), F.col("order_date")).alias("lag"))
    agg = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("lag") > days).alias("late_rows"),
                                    F.max("lag").alias("max_lag_days"))
    return agg.select("month", "rows", "late_rows", ratio4(F.col("late_rows") / F.col("rows")).alias("late_share"),
                      F.col("max_lag_days").cast("int"))


def pending_order_outcomes(orders: DataFrame) -> DataFrame:
    """What became of orders that first arrived as pending, per month of that first row: their latest
    status, its share of the month's orders and the mean days between first and latest row."""
    row = F.struct("loaded_at", "status", "order_date")
    sent = (orders.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.min(row).alias("first"), F.max(row).alias("last")).where(F.col("first.status") == "pending"))
    days = (F.unix_micros("last.loaded_at") - F.unix_micros("first.loaded_at")) / 86_400_000_000
    out = sent.groupBy(month_of("first.order_date").alias("month"), F.col("last.status").alias("final_status")).agg(
        F.count(F.lit(1)).alias("orders"), money(F.avg(days)).alias("avg_days"))
    share = F.col("orders") / F.sum("orders").over(Window.partitionBy("month"))
    return out.select("month", "final_status", "orders", ratio4(share).alias("share"), "avg_days")


def late_row_restatement(orders: DataFrame, cutoff: dt.datetime = RESTATEMENT_CUTOFF) -> DataFrame:
    """How each month's trend changed between the rows landed before ``cutoff`` and all rows.

    Both trends come from one aggregate over the completed rows: the "as of" figures only count
    rows landed before the cutoff. A month absent from the earlier trend shows 0 there."""
    cut_micros = int(cutoff.timestamp() * 1_000_000)
    early = F.unix_micros("loaded_at") < F.lit(cut_micros)
    amount = order_amount()
    agg = (marts.completed(orders).groupBy(month_of("order_date").alias("month"))
           .agg(F.count_if(early).alias("__rows_as_of"),
                F.count(F.when(early, F.col("order_id"))).alias("orders_as_of"),
                F.sum(F.when(early, amount)).alias("__rev_as_of"),
                F.count("order_id").alias("orders_now"),
                money(F.sum(amount)).alias("revenue_now")))
    revenue_as_of = F.when(F.col("__rows_as_of") > 0, money("__rev_as_of")).otherwise(F.lit(0.0))
    return agg.select("month", F.col("orders_as_of").cast("long"), revenue_as_of.alias("revenue_as_of"),
                      F.col("orders_now").cast("long"), "revenue_now",
                      money(F.col("revenue_now") - revenue_as_of).alias("revenue_change"))


# Reference SQL (DuckDB dialect) stating what each analysis returns.
_COMPLETED_AMOUNTS = "SELECT *, quantity * unit_price AS amount FROM purchases WHERE status = 'completed'"
_MONTH = "strftime({d}, '%Y-%m')"

FIND_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.unit_price, o.order_date, o.status,
       c.name, c.region, p.product_name, ROUND(o.quantity * o.unit_price, 2) AS order_value
FROM purchases o
LEFT JOIN buyers c ON o.customer_id = c.customer_id
LEFT JOIN goods p ON o.product_id = p.product_id
WHERE o.status = 'pending' AND o.order_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH agg AS (
  SELECT customer_id, COUNT(order_id) AS n, SUM(amount) AS rev, COUNT(amount) AS na,
         MIN(order_date) AS f, MAX(order_date) AS l
  FROM ({_COMPLETED_AMOUNTS}) WHERE customer_id IS NOT NULL GROUP BY 1),
people AS (SELECT DISTINCT customer_id, name, region, signup_date FROM buyers WHERE customer_id IS NOT NULL)
SELECT p.customer_id, p.name, p.region, p.signup_date,
       COALESCE(a.n, 0) AS total_orders, COALESCE(ROUND(a.rev, 2), 0.0) AS total_revenue,
       ROUND(a.rev / NULLIF(a.na, 0), 2) AS avg_order_value, a.f AS first_order_date, a.l AS last_order_date
FROM people p LEFT JOIN agg a ON p.customer_id = a.customer_id
"""

STATUS_BREAKDOWN_SQL = """
SELECT status, COUNT(order_id) AS total_orders, ROUND(SUM(quantity * unit_price), 2) AS total_value
FROM purchases GROUP BY 1
"""

_REGION_PAIRS = f"""
SELECT c.region, {_MONTH.format(d="o.order_date")} AS month, o.order_id, o.customer_id,
       o.quantity * o.unit_price AS amount, o.order_date
FROM purchases o JOIN buyers c ON o.customer_id = c.customer_id
WHERE o.status = 'completed'
"""

ROLLUP_REGION_MONTH_SQL = f"""
SELECT CASE GROUPING(region, month) WHEN 0 THEN 'region_month' WHEN 1 THEN 'region' ELSE 'all' END AS level,
       region, month, COUNT(order_id) AS total_orders, ROUND(SUM(amount), 2) AS total_revenue
FROM ({_REGION_PAIRS}) GROUP BY ROLLUP (region, month)
"""

CUBE_REGION_CATEGORY_SQL = """
SELECT CASE GROUPING(region, category) WHEN 0 THEN 'region_category' WHEN 1 THEN 'region'
            WHEN 2 THEN 'category' ELSE 'all' END AS level,
       region, category, ROUND(SUM(amount), 2) AS total_revenue
FROM (SELECT c.region, p.category, o.quantity * o.unit_price AS amount
      FROM purchases o JOIN buyers c ON o.customer_id = c.customer_id JOIN goods p ON o.product_id = p.product_id
      WHERE o.status = 'completed')
GROUP BY CUBE (region, category)
"""

REGION_MONTH_PIVOT_SQL = f"""
SELECT month,
       ROUND(SUM(amount) FILTER (WHERE region = 'North'), 2) AS "North",
       ROUND(SUM(amount) FILTER (WHERE region = 'South'), 2) AS "South",
       ROUND(SUM(amount) FILTER (WHERE region = 'East'), 2) AS "East",
       ROUND(SUM(amount) FILTER (WHERE region = 'West'), 2) AS "West"
FROM ({_REGION_PAIRS}) WHERE region IN ('North', 'South', 'East', 'West')
GROUP BY month
"""

DISCOUNT_VS_LIST_SQL = """
WITH cur AS (
  SELECT product_id, unit_price AS list_price FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY loaded_at DESC, product_name DESC NULLS LAST,
                                 unit_price DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM goods WHERE product_id IS NOT NULL) WHERE rn = 1),
paid AS (SELECT product_id, AVG(unit_price) AS a FROM purchases
         WHERE status = 'completed' AND unit_price IS NOT NULL AND product_id IS NOT NULL GROUP BY 1)
SELECT p.product_id, c.list_price, ROUND(p.a, 2) AS avg_paid, ROUND(1 - p.a / c.list_price, 4) AS discount
FROM paid p JOIN cur c ON p.product_id = c.product_id
WHERE c.list_price IS NOT NULL AND c.list_price <> 0
"""

PRICE_OUTLIERS_SQL = """
WITH c AS (SELECT * FROM purchases WHERE status = 'completed'),
med AS (SELECT product_id, median(unit_price) AS m FROM c
        WHERE product_id IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1)
SELECT c.order_id, c.product_id, c.unit_price, med.m AS median_price
FROM c JOIN med ON c.product_id = med.product_id
WHERE c.unit_price > 10 * med.m
"""

ORDER_VALUE_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN a >= 1 THEN power(10, floor(log10(a))) WHEN a >= 0 THEN 0 ELSE -1 END AS DOUBLE) AS bucket_low,
       COUNT(*) AS orders, ROUND(SUM(a), 2) AS total
FROM (SELECT quantity * unit_price AS a FROM purchases WHERE status = 'completed')
WHERE a IS NOT NULL GROUP BY 1
"""

ORDER_VALUE_PERCENTILES_SQL = f"""
WITH a AS (SELECT region, amount FROM ({_REGION_PAIRS}) WHERE amount IS NOT NULL),
r AS (SELECT region, amount, ROW_NUMBER() OVER (PARTITION BY region ORDER BY amount) AS rn,
             COUNT(*) OVER (PARTITION BY region) AS n FROM a)
SELECT region, n,
       MIN(amount) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS p50,
       MIN(amount) FILTER (WHERE rn >= (n * 90 + 99) // 100) AS p90,
       MIN(amount) FILTER (WHERE rn >= (n * 99 + 99) // 100) AS p99
FROM r GROUP BY region, n
"""

MART_RECONCILIATION_SQL = f"""
WITH c AS ({_COMPLETED_AMOUNTS}),
tot AS (SELECT SUM(amount) AS s FROM c),
parts AS (
  SELECT 'completed_orders' AS source, (SELECT s FROM tot) AS s
  UNION ALL SELECT 'revenue_by_region', SUM(o.amount) FROM c o JOIN buyers b ON o.customer_id = b.customer_id
  UNION ALL SELECT 'revenue_by_product', SUM(o.amount) FROM c o JOIN goods g ON o.product_id = g.product_id
  UNION ALL SELECT 'monthly_trend', SUM(amount) FROM c)
SELECT source, ROUND(s, 2) AS total_revenue, ROUND((SELECT s FROM tot) - s, 2) AS revenue_gap FROM parts
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT customer_id FROM buyers
WHERE customer_id IS NOT NULL AND customer_id NOT IN (
  SELECT customer_id FROM purchases WHERE status = 'completed' AND customer_id IS NOT NULL)
"""

UNSOLD_PRODUCTS_SQL = """
SELECT DISTINCT product_id FROM goods
WHERE product_id IS NOT NULL AND product_id NOT IN (
  SELECT product_id FROM purchases WHERE status = 'completed' AND product_id IS NOT NULL)
"""

TOP_CUSTOMERS_PER_REGION_SQL = f"""
WITH p AS (SELECT region, customer_id, COALESCE(SUM(amount), 0) AS rev FROM ({_REGION_PAIRS}) GROUP BY 1, 2)
SELECT region, CAST(rn AS INTEGER) AS rank, customer_id, ROUND(rev, 2) AS revenue
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY rev DESC, customer_id) AS rn FROM p)
WHERE rn <= 5
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH p AS (SELECT g.category, o.product_id, COALESCE(SUM(o.quantity * o.unit_price), 0) AS rev
           FROM purchases o JOIN goods g ON o.product_id = g.product_id
           WHERE o.status = 'completed' GROUP BY 1, 2)
SELECT category, CAST(rn AS INTEGER) AS rank, product_id, ROUND(rev, 2) AS revenue
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY rev DESC, product_id) AS rn FROM p)
WHERE rn <= 3
"""

REVENUE_FORECAST_SQL = f"""
WITH p AS (SELECT region, (year(order_date) - 2022) * 12 + month(order_date) - 1 AS t, amount
           FROM ({_REGION_PAIRS}) WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'),
y AS (SELECT region, t, COALESCE(SUM(amount), 0) AS y FROM p GROUP BY 1, 2),
s AS (SELECT region, SUM(y) AS sy, SUM(t * y) AS sty FROM y GROUP BY 1),
f AS (SELECT region, sy, (48 * sty - 1128 * sy) / (48.0 * 35720 - 1128.0 * 1128) AS b FROM s)
SELECT region, v.month, ROUND((sy - b * 1128) / 48 + b * v.t, 2) AS forecast_revenue
FROM f, (VALUES ('2026-01', 48), ('2026-02', 49), ('2026-03', 50)) AS v(month, t)
"""

LATE_ORDERS_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag > 7) AS late_rows,
       ROUND(COUNT(*) FILTER (WHERE lag > 7) / COUNT(*), 4) AS late_share, CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM (SELECT order_date, CAST(timezone('UTC', loaded_at) AS DATE) - order_date AS lag
      FROM purchases WHERE order_date IS NOT NULL)
GROUP BY 1
"""

LATE_ROW_RESTATEMENT_SQL = """
WITH a AS (SELECT strftime(order_date, '%Y-%m') AS month, COUNT(order_id) AS o, ROUND(SUM(quantity * unit_price), 2) AS r
           FROM purchases WHERE status = 'completed' AND loaded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY 1),
n AS (SELECT strftime(order_date, '%Y-%m') AS month, COUNT(order_id) AS o, ROUND(SUM(quantity * unit_price), 2) AS r
      FROM purchases WHERE status = 'completed' GROUP BY 1)
SELECT n.month, COALESCE(a.o, 0) AS orders_as_of,
       CASE WHEN a.o IS NULL THEN 0.0 ELSE a.r END AS revenue_as_of,
       n.o AS orders_now, n.r AS revenue_now,
       ROUND(n.r - CASE WHEN a.o IS NULL THEN 0.0 ELSE a.r END, 2) AS revenue_change
FROM n LEFT JOIN a ON n.month IS NOT DISTINCT FROM a.month
"""

PENDING_ORDER_OUTCOMES_SQL = """
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY loaded_at, status NULLS FIRST, order_date NULLS FIRST) AS a,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST) AS z
  FROM purchases WHERE order_id IS NOT NULL),
o AS (
  SELECT strftime(f.order_date, '%Y-%m') AS month, l.status AS final_status,
         (epoch_us(l.loaded_at) - epoch_us(f.loaded_at)) / 86400000000 AS days
  FROM r f JOIN r l ON f.order_id = l.order_id AND f.a = 1 AND l.z = 1 WHERE f.status = 'pending')
SELECT month, final_status, COUNT(*) AS orders, ROUND(COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY month), 4) AS share,
       ROUND(AVG(days), 2) AS avg_days
FROM o GROUP BY month, final_status
"""
