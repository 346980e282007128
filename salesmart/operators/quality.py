"""Data-contract checks on the raw tables: keys, references, value domains, repeats, profiles.

The stated domains (allowed statuses, regions, categories) come from a reference table of any size.
Counts are taken per distinct value before they meet the domain, so a hot value such as 'completed'
is one row of that join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import money, safe_ratio, utc_day
from salesmart.operators import marts
from salesmart.operators.analysis import latest_rows
from salesmart.operators.joins import join_on_groups

# Names of the order rules, in sorted order.
ORDER_RULES = ("bad_quantity", "bad_status", "bad_unit_price", "null_customer_id",
               "null_order_date", "null_order_id", "null_product_id")

# Raw table -> (key column, column with a stated domain).
CONTRACT_TABLES = {
    "orders": ("order_id", "status"),
    "customers": ("customer_id", "region"),
    "products": ("product_id", "category"),
}


def domain(allowed: DataFrame, table_name: str, column_name: str) -> DataFrame:
    """``value``: the distinct allowed values of one column."""
    return (allowed.where((F.col("table_name") == table_name) & (F.col("column_name") == column_name))
            .where(F.col("value").isNotNull()).select("value").distinct())


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def with_canonical(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Adds ``canonical``: the allowed value equal to ``column`` after trimming white space and ignoring
    case (the first in text order if several are), else NULL."""
    spellings = values.groupBy(F.lower("value").alias("__norm")).agg(F.min("value").alias("canonical"))
    return df.withColumn("__norm", F.lower(strip_space(F.col(column)))).join(spellings, "__norm", "left").drop("__norm")


def variants(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Each distinct raw value (NULL one row) with its row count, canonical value and exactness."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    exact = values.select(F.col("value").alias("__value"))
    found = with_canonical(counts, column, values).join(exact, F.col(column) == F.col("__value"), "left")
    return found.select(column, "canonical", "row_count", F.col("__value").isNotNull().alias("exact"))


def status_variants(orders: DataFrame, allowed: DataFrame) -> DataFrame:
    return variants(orders, "status", domain(allowed, "orders", "status"))


def region_variants(customers: DataFrame, allowed: DataFrame) -> DataFrame:
    return variants(customers, "region", domain(allowed, "customers", "region"))


def _canonical_regions(orders: DataFrame, customers: DataFrame, allowed: DataFrame) -> DataFrame:
    """Measures per stated region, with the distinct raw spellings and whether a NULL region fed the row."""
    values = domain(allowed, "customers", "region")
    raw = customers.select("customer_id", F.col("region").alias("raw_region"))
    spellings = with_canonical(raw.select("raw_region").distinct(), "raw_region", values)
    mapped = join_on_groups(raw, spellings.withColumnRenamed("canonical", "region"), ["raw_region"])
    per_customer = marts.partial_sums(orders, "customer_id")
    pairs = per_customer.join(mapped, "customer_id")
    agg = pairs.groupBy("region").agg(
        F.sum("n_orders").alias("total_orders"), F.sum("revenue").alias("revenue"), F.sum("n_amounts").alias("n_amounts"),
        F.count_distinct("raw_region").alias("raw_variants"), F.max(F.col("raw_region").isNull().cast("long")).alias("unnamed"))
    return agg.select("region", "total_orders", money("revenue").alias("total_revenue"),
                      money(safe_ratio("revenue", "n_amounts")).alias("avg_order_value"), "raw_variants", "unnamed")


def canonical_revenue_by_region(orders: DataFrame, customers: DataFrame, allowed: DataFrame) -> DataFrame:
    """The regional mart with each customer's region spelling mapped to its stated value (white
    space trimmed, case ignored); spellings that match no stated region fall into a NULL region.
    ``raw_variants`` tells how many distinct raw spellings fed each row."""
    return _canonical_regions(orders, customers, allowed).drop("unnamed")


def revenue_by_region_current(orders: DataFrame, customers: DataFrame, allowed: DataFrame) -> DataFrame:
    """The same mart over the latest row of each order and customer, so that neither re-sent rows nor
    spellings split or double revenue. A missing region counts as one of the ``raw_spellings``."""
    found = _canonical_regions(latest_rows(orders, "order_id"), latest_rows(customers, "customer_id"), allowed)
    return found.select("region", (F.col("raw_variants") + F.col("unnamed")).alias("raw_spellings"), "total_orders",
                        "total_revenue", "avg_order_value")


def attribute_changes(rows: DataFrame, key: str, attribute: str, landed: str = "loaded_at") -> DataFrame:
    """Re-deliveries of a key that changed ``attribute``: the value before and after and when the
    changing row landed (``key, old, new, changed_at``).

    Distinct versions are ordered by landing time within each (key, landing day), and the first
    version of a day is compared with the last version of the key's previous landing day, so even
    a key delivered very many times is spread over one window per day."""
    versions = (rows.where(F.col(key).isNotNull())
                .select(key, attribute, landed).distinct()
                .withColumn("__day", utc_day(landed)))
    in_day = Window.partitionBy(key, "__day").orderBy(landed, F.asc_nulls_first(attribute))
    ordered = versions.select("*", F.lag(attribute).over(in_day).alias("__prev"),
                              F.row_number().over(in_day).alias("__pos"))
    day_last = versions.groupBy(key, "__day").agg(F.max(F.struct(landed, attribute)).alias("__last"))
    by_day = Window.partitionBy(key).orderBy("__day")
    carried = day_last.select(key, "__day", F.lag(f"__last.{attribute}").over(by_day).alias("__carried"),
                              (F.row_number().over(by_day) > 1).alias("__has_earlier"))
    joined = ordered.join(carried, [key, "__day"])
    first = F.col("__pos") == 1
    old = F.when(first, F.col("__carried")).otherwise(F.col("__prev"))
    has_old = F.when(first, F.col("__has_earlier")).otherwise(F.lit(True))
    changes = joined.where(has_old & ~old.eqNullSafe(F.col(attribute)))
    return changes.select(key, old.alias("old"), F.col(attribute).alias("new"), F.col(landed).alias("changed_at"))


def customer_region_moves(customers: DataFrame) -> DataFrame:
    """Customers whose re-delivered rows changed region, with the region before and after."""
    moves = attribute_changes(customers, "customer_id", "region")
    return moves.select("customer_id", F.col("old").alias("old_region"), F.col("new").alias("new_region"),
                        "changed_at")


def price_changes(products: DataFrame) -> DataFrame:
    """Products whose re-delivered rows changed list price, with the price before and after."""
    changes = attribute_changes(products, "product_id", "unit_price")
    return changes.select("product_id", F.col("old").alias("old_price"), F.col("new").alias("new_price"),
                          "changed_at")


def late_share_by_landing_day(orders: DataFrame, days: int = 7) -> DataFrame:
    """Per landing day (UTC): rows, rows whose order date lies more than ``days`` earlier, and
    their share, to watch how late the feed delivers."""
    day = utc_day("loaded_at")
    late = F.datediff(day, F.col("order_date")) > days
    agg = orders.groupBy(day.alias("landing_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"))
    return agg.select("landing_day", "rows", "late_rows",
                      F.round(F.col("late_rows") / F.col("rows"), 4).alias("late_share"))


def _unknown_refs(orders: DataFrame, ref: str, dim: DataFrame) -> Column:
    """Rows of ``orders`` whose non-NULL ``ref`` matches no key of ``dim``, counted on per-id totals."""
    per_id = orders.where(F.col(ref).isNotNull()).groupBy(ref).agg(F.count(F.lit(1)).alias("__n"))
    keys = dim.select(ref).where(F.col(ref).isNotNull()).distinct()
    return per_id.join(keys, ref, "left_anti").agg(F.coalesce(F.sum("__n"), F.lit(0))).scalar()


def _outside_domain(df: DataFrame, column: str, values: DataFrame) -> Column:
    """Rows of ``df`` whose ``column`` is no allowed value or NULL, counted on per-value totals."""
    per_value = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("__n"))
    return per_value.join(values, "value", "left_anti").agg(F.coalesce(F.sum("__n"), F.lit(0))).scalar()


def contract_check(orders: DataFrame, customers: DataFrame, products: DataFrame, allowed: DataFrame) -> DataFrame:
    """Violations of the stated keys, references and domains: eleven (table_name, rule, violations)."""
    frames = {"orders": orders, "customers": customers, "products": products}
    parts = []
    for table, (key, dom_col) in CONTRACT_TABLES.items():
        df = frames[table]
        values = domain(allowed, table, dom_col)
        bad_rule = {"orders": "bad_status", "customers": "bad_region", "products": "bad_category"}[table]
        agg = df.agg(F.count_if(F.col(key).isNull()).alias("null_key"),
                     (F.count(key) - F.count_distinct(key)).alias("duplicate_key"))
        agg = agg.select("*", _outside_domain(df, dom_col, values).alias(bad_rule))
        rules = ["null_key", "duplicate_key", bad_rule]
        if table == "orders":
            agg = agg.select("*", _unknown_refs(orders, "customer_id", customers).alias("unknown_customer"),
                             _unknown_refs(orders, "product_id", products).alias("unknown_product"))
            rules = ["null_key", "duplicate_key", "unknown_customer", "unknown_product", bad_rule]
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in rules])).alias("r"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "r.rule", "r.violations"))
    return reduce(DataFrame.unionByName, parts)


def order_reasons(known_status: Column) -> Column:
    """Sorted names of the order rules a row fails; empty when the row is valid."""
    checks = {
        "bad_quantity": F.col("quantity").isNull() | (F.col("quantity") < 1),
        "bad_status": ~known_status,
        "bad_unit_price": F.col("unit_price").isNull() | (F.col("unit_price") < 0) | F.isnan("unit_price"),
        "null_customer_id": F.col("customer_id").isNull(),
        "null_order_date": F.col("order_date").isNull(),
        "null_order_id": F.col("order_id").isNull(),
        "null_product_id": F.col("product_id").isNull(),
    }
    return F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in ORDER_RULES]))


def validate_orders(orders: DataFrame, allowed: DataFrame) -> DataFrame:
    """Every order row with ``reasons``: the sorted list of failed rules, empty when valid."""
    known = domain(allowed, "orders", "status").withColumnRenamed("value", "__status")
    checked = orders.join(known, F.col("status") == F.col("__status"), "left")
    return checked.select(*orders.columns, order_reasons(F.col("__status").isNotNull()).alias("reasons"))


def orphan_orders(orders: DataFrame, customers: DataFrame, products: DataFrame, many: int = 100_000) -> DataFrame:
    """Order rows referencing a customer or product id that no dimension row has.

    The ids missing from each dimension are found on distinct ids first; that set is small in
    practice, so flagging rows joins the fact to it instead of to the whole dimension. Ids of more than
    ``many`` rows are few, whatever the size, and are flagged where the rows are; these rows and those
    without an id are then spread over all tasks, so none gets all orders of a large account."""
    def flag(rows: DataFrame, ref: str, dim: DataFrame) -> DataFrame:
        ids = orders.where(F.col(ref).isNotNull()).groupBy(ref).agg(F.count(F.lit(1)).alias("__rows"))
        keys = dim.select(ref).where(F.col(ref).isNotNull()).distinct().withColumn("__known", F.lit(True))
        large = ids.where(F.col("__rows") > many).join(keys, ref, "left").select(ref, F.col("__known").isNull().alias("__large"))
        missing = ids.join(keys, ref, "left_anti").select(F.col(ref).alias("__id"), F.lit(0).cast("long").alias("__spread"), F.lit(True).alias("__miss"))
        apart = F.col("__large").isNotNull() | F.col(ref).isNull()
        rows = (rows.join(F.broadcast(large), ref, "left")
                .withColumn("__id", F.when(~apart, F.col(ref)))
                .withColumn("__spread", F.when(apart, F.xxhash64(*orders.columns)).otherwise(F.lit(0))))
        return (rows.join(missing, ["__id", "__spread"], "left")
                .withColumn(f"missing_{ref.removesuffix('_id')}", F.coalesce("__large", "__miss", F.lit(False)))
                .drop("__id", "__spread", "__large", "__miss"))

    flagged = flag(flag(orders, "customer_id", customers), "product_id", products)
    return (flagged.where(F.col("missing_customer") | F.col("missing_product"))
            .select(*orders.columns, "missing_customer", "missing_product"))


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values held by two or more rows, per table, with row and distinct-version counts."""
    parts = []
    for name, (df, key) in tables.items():
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies")).where(F.col(key).isNotNull())
        per_key = versions.groupBy(key).agg(F.sum("__copies").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        parts.append(per_key.where(F.col("row_count") >= 2).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
            F.col("row_count").cast("long"), F.col("versions").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows delivered two or more times, with their number of copies."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def dedup_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (NULL equal to NULL); differing versions all stay."""
    return df.distinct()


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, NULL and distinct non-NULL counts of every column of every table.

    Each column is counted from a scan of its own, so every value is read once and no row is copied."""
    parts = []
    for name, df in tables.items():
        for c in df.columns:
            values = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            parts.append(values.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                F.count("value").alias("distinct_count")).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) stating what each check returns.
def _allowed(table: str, column: str) -> str:
    return f"(SELECT value FROM allowed_values WHERE table_name = '{table}' AND column_name = '{column}')"


CONTRACT_CHECK_SQL = f"""
SELECT 'orders' AS table_name, 'null_key' AS rule, COUNT(*) FILTER (WHERE order_id IS NULL) AS violations FROM purchases
UNION ALL SELECT 'orders', 'duplicate_key', COUNT(order_id) - COUNT(DISTINCT order_id) FROM purchases
UNION ALL SELECT 'orders', 'unknown_customer', COUNT(*) FROM purchases o
  WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = o.customer_id)
UNION ALL SELECT 'orders', 'unknown_product', COUNT(*) FROM purchases o
  WHERE o.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM goods g WHERE g.product_id = o.product_id)
UNION ALL SELECT 'orders', 'bad_status', COUNT(*) FROM purchases
  WHERE status IS NULL OR status NOT IN {_allowed('orders', 'status')}
UNION ALL SELECT 'customers', 'null_key', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM buyers
UNION ALL SELECT 'customers', 'duplicate_key', COUNT(customer_id) - COUNT(DISTINCT customer_id) FROM buyers
UNION ALL SELECT 'customers', 'bad_region', COUNT(*) FROM buyers
  WHERE region IS NULL OR region NOT IN {_allowed('customers', 'region')}
UNION ALL SELECT 'products', 'null_key', COUNT(*) FILTER (WHERE product_id IS NULL) FROM goods
UNION ALL SELECT 'products', 'duplicate_key', COUNT(product_id) - COUNT(DISTINCT product_id) FROM goods
UNION ALL SELECT 'products', 'bad_category', COUNT(*) FROM goods
  WHERE category IS NULL OR category NOT IN {_allowed('products', 'category')}
"""

VALIDATE_ORDERS_SQL = f"""
SELECT *, list_filter([
    CASE WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity' END,
    CASE WHEN status IS NULL OR status NOT IN {_allowed('orders', 'status')} THEN 'bad_status' END,
    CASE WHEN unit_price IS NULL OR unit_price < 0 OR isnan(unit_price) THEN 'bad_unit_price' END,
    CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
    CASE WHEN order_date IS NULL THEN 'null_order_date' END,
    CASE WHEN order_id IS NULL THEN 'null_order_id' END,
    CASE WHEN product_id IS NULL THEN 'null_product_id' END], lambda x: x IS NOT NULL) AS reasons
FROM purchases
"""

ORPHAN_ORDERS_SQL = """
SELECT * FROM (
  SELECT o.*,
         o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = o.customer_id)
           AS missing_customer,
         o.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM goods g WHERE g.product_id = o.product_id)
           AS missing_product
  FROM purchases o)
WHERE missing_customer OR missing_product
"""

DUPLICATE_KEYS_SQL = """
SELECT 'orders' AS table_name, order_id AS key_value, SUM(c) AS row_count, COUNT(*) AS versions
FROM (SELECT *, COUNT(*) AS c FROM purchases GROUP BY ALL) WHERE order_id IS NOT NULL
GROUP BY order_id HAVING SUM(c) >= 2
UNION ALL
SELECT 'customers', customer_id, SUM(c), COUNT(*)
FROM (SELECT *, COUNT(*) AS c FROM buyers GROUP BY ALL) WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING SUM(c) >= 2
UNION ALL
SELECT 'products', product_id, SUM(c), COUNT(*)
FROM (SELECT *, COUNT(*) AS c FROM goods GROUP BY ALL) WHERE product_id IS NOT NULL
GROUP BY product_id HAVING SUM(c) >= 2
"""

EXACT_DUPLICATE_ROWS_SQL = "SELECT *, COUNT(*) AS copies FROM purchases GROUP BY ALL HAVING COUNT(*) >= 2"

DEDUP_ORDERS_SQL = "SELECT DISTINCT * FROM purchases"


def _variants_sql(source: str, column: str, table: str) -> str:
    return f"""
WITH a AS {_allowed(table, column)}, s AS (SELECT {column}, COUNT(*) AS row_count FROM {source} GROUP BY 1)
SELECT s.{column},
       (SELECT MIN(value) FROM a WHERE lower(a.value) = lower(regexp_replace(s.{column}, '^\\s+|\\s+$', '', 'g')))
         AS canonical,
       s.row_count, COALESCE(s.{column} IN (SELECT value FROM a), false) AS exact
FROM s
"""


STATUS_VARIANTS_SQL = _variants_sql("purchases", "status", "orders")

PRICE_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT product_id, unit_price, loaded_at FROM goods WHERE product_id IS NOT NULL),
m AS (SELECT product_id, LAG(unit_price) OVER w AS old_price, unit_price AS new_price, loaded_at AS changed_at,
             ROW_NUMBER() OVER w AS n
      FROM v WINDOW w AS (PARTITION BY product_id ORDER BY loaded_at, unit_price NULLS FIRST))
SELECT product_id, old_price, new_price, changed_at FROM m
WHERE n > 1 AND old_price IS DISTINCT FROM new_price
"""

LATE_SHARE_BY_LANDING_DAY_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS landing_day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - order_date > 7) AS late_rows,
       ROUND(COUNT(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - order_date > 7) / COUNT(*), 4)
         AS late_share
FROM purchases GROUP BY 1
"""

CUSTOMER_REGION_MOVES_SQL = """
WITH v AS (SELECT DISTINCT customer_id, region, loaded_at FROM buyers WHERE customer_id IS NOT NULL),
m AS (SELECT customer_id, LAG(region) OVER w AS old_region, region AS new_region, loaded_at AS changed_at,
             ROW_NUMBER() OVER w AS n
      FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at, region NULLS FIRST))
SELECT customer_id, old_region, new_region, changed_at FROM m
WHERE n > 1 AND old_region IS DISTINCT FROM new_region
"""
REGION_VARIANTS_SQL = _variants_sql("buyers", "region", "customers")

_PROFILED = {
    "purchases": ["order_id", "customer_id", "product_id", "quantity", "unit_price", "order_date", "status",
                  "loaded_at"],
    "buyers": ["customer_id", "name", "email", "region", "signup_date", "loaded_at"],
    "goods": ["product_id", "product_name", "unit_price", "category", "loaded_at"],
}

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS row_count, "
    f"COUNT(*) - COUNT({c}) AS null_count, COUNT(DISTINCT {c}) AS distinct_count FROM {t}"
    for t, cols in _PROFILED.items() for c in cols)
