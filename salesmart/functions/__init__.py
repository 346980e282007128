"""Column expressions: business measures and delimited-text parsing."""

from salesmart.functions.measures import (
    COMPLETED,
    avg_order_value,
    total_orders,
    total_revenue,
    units_sold,
    is_completed,
    money,
    month_from_index,
    month_index,
    month_of,
    order_amount,
    ratio4,
    safe_ratio,
    utc_day,
)

__all__ = [
    "COMPLETED",
    "avg_order_value",
    "total_orders",
    "total_revenue",
    "units_sold",
    "is_completed",
    "money",
    "month_from_index",
    "month_index",
    "month_of",
    "order_amount",
    "ratio4",
    "safe_ratio",
    "utc_day",
]
