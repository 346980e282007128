"""Order, ranking and trend questions on hand-worked rows (all ids and names are invented)."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart import schemas
from salesmart.operators import analysis, marts, quality

D = dt.date
ORDERS = [
    ("O1", "C1", "P1", 2, 10.0, D(2024, 1, 5), "completed"),
    ("O2", "C1", "P2", 1, 5.0, D(2024, 1, 31), "pending"),
    ("O3", "C2", "P2", 3, 5.0, D(2024, 2, 1), "completed"),
    ("O4", "C9", "P1", 1, 9.0, D(2024, 2, 3), "pending"),
    ("O5", "C2", "P3", 1, None, D(2024, 2, 9), "completed"),
    ("O6", "C1", "P1", 1, 7.0, None, None),
]
CUSTOMERS = [("C1", "Ann", None, "North", D(2023, 1, 1)), ("C2", "Bo", None, " north", None), ("C3", "Cy", None, "Mars", None)]
PRODUCTS = [("P1", "Lamp", 9.0, "Furniture"), ("P2", "Mouse", 5.0, "Accessories"), ("P3", "Desk", 1.0, None)]
TREND = [("2023-12", 4, 50.0), ("2024-01", 2, 20.0), ("2024-02", 1, None), ("2024-04", 3, 10.5), ("2024-12", 1, 75.0), (None, 9, 99.0)]


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(ORDERS, schemas.ORDERS), spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS),
            spark.createDataFrame(PRODUCTS, schemas.PRODUCTS))


@pytest.fixture(scope="module")
def trend(spark):
    return spark.createDataFrame(TREND, "month string, total_orders long, total_revenue double")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_find_orders_keeps_orders_without_details(tables):
    found = analysis.find_orders(*tables, status="pending", start=D(2024, 1, 31), end=D(2024, 2, 3))
    assert rows(found.select("order_id", "name", "region", "product_name", "order_value")) == [
        ("O2", "Ann", "North", "Mouse", 5.0), ("O4", None, None, "Lamp", 9.0)]
    assert rows(analysis.find_orders(*tables, customer_id="C2").select("order_id")) == [("O3",), ("O5",)]


def test_customer_summary(tables):
    assert rows(analysis.customer_summary(tables[0], tables[1]).drop("name", "region", "signup_date")) == [
        ("C1", 1, 20.0, 20.0, D(2024, 1, 5), D(2024, 1, 5)),
        ("C2", 2, 15.0, 15.0, D(2024, 2, 1), D(2024, 2, 9)),
        ("C3", 0, 0.0, None, None, None)]


def test_status_breakdown(tables):
    assert rows(analysis.status_breakdown(tables[0])) == [("completed", 3, 35.0), ("pending", 2, 14.0), (None, 1, 7.0)]


def test_best_and_worst_products(tables):
    top = analysis.top_products(tables[0], tables[2], 2).select("rank", "product_id", "units_sold", "total_revenue")
    assert rows(top) == [(1, "P1", 2, 20.0), (2, "P2", 3, 15.0)]
    assert rows(analysis.least_selling_products(tables[0], tables[2], 1).select("rank", "product_id")) == [(1, "P2")]


def test_months_compare_with_calendar_months(trend):
    change = {r.month: (r.prev_revenue, r.revenue_change) for r in analysis.monthly_change(trend).collect()}
    assert change == {"2023-12": (None, None), "2024-01": (50.0, -30.0), "2024-02": (20.0, None),
                      "2024-04": (None, None), "2024-12": (None, None), None: (None, None)}
    yearly = {r.month: r.yoy_growth for r in analysis.year_over_year(trend).collect()}
    assert yearly == {"2023-12": None, "2024-01": None, "2024-02": None, "2024-04": None, "2024-12": 0.5}
    rolling = {r.month: r.rolling_revenue for r in analysis.rolling_revenue(trend).collect()}
    assert rolling == {"2023-12": 50.0, "2024-01": 70.0, "2024-02": 70.0, "2024-04": 10.5, "2024-12": 75.0}
    running = [(r.month, r.cumulative_orders, r.cumulative_revenue) for r in analysis.running_revenue(trend).orderBy("month").collect()]
    assert running == [("2023-12", 4, 50.0), ("2024-01", 6, 70.0), ("2024-02", 7, 70.0), ("2024-04", 10, 80.5), ("2024-12", 11, 155.5)]


def test_shares_and_ranks(spark):
    mart = spark.createDataFrame([("a", 30.0), ("b", 10.0), ("c", 10.0), ("d", None)], "k string, total_revenue double")
    assert rows(analysis.with_revenue_share(mart)) == [
        ("a", 30.0, 0.6, 1), ("b", 10.0, 0.2, 2), ("c", 10.0, 0.2, 2), ("d", None, None, 4)]


def test_published_order(spark, trend):
    assert [r.month for r in marts.in_published_order("monthly_trend", trend).collect()] == [
        None, "2023-12", "2024-01", "2024-02", "2024-04", "2024-12"]
    mart = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", None), ("d", 7.0)], "region string, total_revenue double")
    assert [r.region for r in marts.in_published_order("revenue_by_region", mart).collect()] == ["d", "a", "b", "c"]


def test_region_spellings_fold_into_stated_regions(spark, tables):
    allowed = spark.createDataFrame([("customers", "region", "North")], "table_name string, column_name string, value string")
    found = quality.canonical_revenue_by_region(tables[0], tables[1], allowed)
    assert rows(found.select("region", "total_orders", "total_revenue", "raw_variants")) == [("North", 3, 35.0, 2)]
