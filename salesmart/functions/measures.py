"""Column expressions shared by every mart: the completed-order test, order amount, rounding
and calendar buckets. All are built-in Spark expressions, so they stay inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "completed"

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_completed(status: str | Column = "status") -> Column:
    """Exact match on 'completed': case and padding matter, and NULL is not completed."""
    return col(status) == F.lit(COMPLETED)


def order_amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """quantity × the order's own unit price; NULL if either side is NULL."""
    return col(quantity) * col(unit_price)


def money(c: str | Column) -> Column:
    """Half-up rounding to cents, applied once after aggregating."""
    return F.round(col(c), 2)


def ratio4(c: str | Column) -> Column:
    """Half-up rounding to four places, for shares and growth rates."""
    return F.round(col(c), 4)


def month_of(c: str | Column = "order_date") -> Column:
    """Calendar month bucket such as '2024-03'; NULL for a NULL date."""
    return F.date_format(col(c), "yyyy-MM")


def utc_day(ts: str | Column = "loaded_at") -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_index(month: str | Column) -> Column:
    """Months since 0000-01 for a 'yyyy-MM' string, so calendar neighbours differ by one."""
    m = col(month)
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int") - 1


def month_from_index(idx: str | Column) -> Column:
    """Inverse of :func:`month_index`."""
    i = col(idx)
    year = F.floor(i / 12).cast("int")
    mon = (i - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, mon)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when the denominator is 0 or NULL (ANSI-safe)."""
    return F.try_divide(col(num), col(den))


# The mart measures, as aggregate expressions over order rows.

def total_orders() -> Column:
    """Orders with a non-NULL id; repeats count, nothing is deduplicated."""
    return F.count("order_id")


def units_sold() -> Column:
    """Sum of non-NULL quantities; NULL if there are none."""
    return F.sum("quantity")


def total_revenue() -> Column:
    """Sum of non-NULL order amounts, rounded once to cents; NULL if there are none."""
    return money(F.sum(order_amount()))


def avg_order_value() -> Column:
    """Mean of the non-NULL order amounts (not revenue ÷ orders), rounded to cents."""
    return money(F.avg(order_amount()))
