"""Serving raw tables and running ad hoc, read-only SQL over them and the published marts.

Raw data is exposed as views in a serving namespace so analysts query ``sales_raw.orders``
rather than file paths. Caller SQL is analysed with ``DESCRIBE QUERY`` before it runs: that
accepts only queries, so DDL, DML and stacked statements are rejected without side effects.
This guards against accidents; it is not a security boundary.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.catalog import ensure_namespace, quote_name

RAW_COLUMNS = {
    "orders": ["order_id", "customer_id", "product_id", "quantity", "unit_price", "order_date", "status"],
    "customers": ["customer_id", "name", "email", "region", "signup_date"],
    "products": ["product_id", "product_name", "unit_price", "category"],
}


def serve_raw_views(spark: SparkSession, namespace: str, tables: dict[str, str], location: str | None = None,
                    columns: dict[str, list[str]] = RAW_COLUMNS) -> dict[str, str]:
    """Create or replace one view per raw table in ``namespace``; returns name -> view name."""
    ensure_namespace(spark, namespace, location)
    views = {}
    for name, table in tables.items():
        view = f"{namespace}.{name}"
        cols = ", ".join(f"`{c}`" for c in columns[name])
        spark.sql(f"CREATE OR REPLACE VIEW {quote_name(view)} AS SELECT {cols} FROM {quote_name(table)}")
        views[name] = view
    return views


class QueryRejected(ValueError):
    """Raised when caller SQL is not a single read-only query."""


def run_sql(spark: SparkSession, sql: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run caller-supplied read-only SQL, with optional named parameters (``:name``)."""
    try:
        spark.sql(f"DESCRIBE QUERY {sql}", args or None)
    except Exception as exc:
        raise QueryRejected(f"not a single read-only query: {exc}") from exc
    return spark.sql(sql, args or None)


def _message(exc: Exception) -> str:
    return (str(exc).strip().splitlines() or [type(exc).__name__])[0]


def fetch(spark: SparkSession, sql: str, max_rows: int = 10_000, args: dict[str, Any] | None = None) -> dict:
    """Rows of an ad hoc query as records, up to ``max_rows``, or ``{"error": message}``.

    The cap is applied by the query itself, so at most ``max_rows + 1`` rows reach the caller;
    ``truncated`` tells whether more existed."""
    try:
        rows = run_sql(spark, sql, args).limit(max_rows + 1).collect()
    except Exception as exc:
        return {"error": _message(exc)}
    records = [r.asDict(recursive=True) for r in rows[:max_rows]]
    return {"results": records, "row_count": len(records), "truncated": len(rows) > max_rows}


def fetch_frame(spark: SparkSession, sql: str, max_rows: int = 10_000) -> DataFrame:
    """The capped rows of an ad hoc query as JSON records, or one row carrying the error.

    The query runs here, so errors that only its rows bring up are reported too. ``truncated`` says
    on every record whether more rows existed."""
    try:
        df = run_sql(spark, sql)
        record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
        found = [r[0] for r in df.limit(max_rows + 1).select(record).collect()]
        rows = [(i, text, None, len(found) > max_rows) for i, text in enumerate(found[:max_rows], 1)]
    except Exception as exc:
        rows = [(None, None, _message(exc), False)]
    return spark.createDataFrame(rows, "row_number int, record string, error string, truncated boolean")


# Reference SQL (DuckDB dialect): rows behind each raw view.
SERVE_RAW_VIEWS_SQL = """
SELECT 'orders' AS view_name, COUNT(*) AS row_count FROM purchases
UNION ALL SELECT 'customers', COUNT(*) FROM buyers
UNION ALL SELECT 'products', COUNT(*) FROM goods
"""
