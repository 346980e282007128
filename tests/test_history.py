"""Customer versions and what builds on them. All customers and orders are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from salesmart.operators.history import customer_versions, extend_history, revenue_by_region_when_ordered
from salesmart.plans.customer_tables import anonymise_inactive, keep_history
from salesmart.plans.stored_view import StoredView
from salesmart.session import list_names
from salesmart.sources.catalog import ensure_namespace

BUYERS = "customer_id string, name string, email string, region string, signup_date date, loaded_at timestamp"
ORDERS = "order_id string, customer_id string, quantity int, unit_price double, order_date date, status string"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def _buyers(spark, rows):
    return spark.createDataFrame([(c, name, None, region, None, when) for c, name, region, when in rows], BUYERS)


def _versions(df):
    return sorted(((r.customer_id, r.name, r.region, r.valid_from.day, r.valid_to and r.valid_to.day, r.last_seen.day)
                   for r in df.collect()), key=str)


def test_versions_end_where_values_change_and_return(spark):
    rows = [("a", "Ann", "North", at(1)), ("a", "Ann", "North", at(2)), ("a", "Ann", None, at(3)), ("a", "Ann", None, at(3)),
            ("a", "Ann", "North", at(5)), ("b", "Bo", "East", at(4)), ("b", "Bob", "East", at(4)), (None, "No", "East", at(1))]
    assert _versions(customer_versions(_buyers(spark, rows))) == [
        ("a", "Ann", "North", 1, 3, 2), ("a", "Ann", "North", 5, None, 5), ("a", "Ann", None, 3, 5, 3), ("b", "Bob", "East", 4, None, 4)]


def test_deliveries_extend_the_history(spark):
    pick = random.Random(4)
    rows = [(pick.choice("abcdef"), pick.choice(["x", "y"]), pick.choice(["North", None]), at(pick.randint(1, 28))) for _ in range(90)]
    whole = _versions(customer_versions(_buyers(spark, rows)))
    parts = [[r for r in rows if low <= r[3].day < high] for low, high in ((1, 9), (9, 10), (10, 29))]
    history = customer_versions(_buyers(spark, parts[0]))
    for part in (parts[0], parts[1], parts[0] + parts[1], parts[2], rows):
        history = extend_history(history, _buyers(spark, part)).checkpoint()
    assert _versions(history) == whole


def test_stored_history(spark):
    root = tempfile.mkdtemp(prefix="salesmart-history-")
    ensure_namespace(spark, "hist_a", f"{root}/_catalog")
    stored = StoredView(spark, "hist_a.customers", f"{root}/customers")
    keep_history(stored, _buyers(spark, [("a", "Ann", "North", at(1))]))
    keep_history(stored, _buyers(spark, [("a", "Ann", "East", at(4))]))
    assert _versions(spark.table("hist_a.customers")) == [("a", "Ann", "East", 4, None, 4), ("a", "Ann", "North", 1, 4, 1)]


def test_orders_count_where_the_customer_lived(spark):
    versions = customer_versions(_buyers(spark, [("a", "Ann", "North", at(5)), ("a", "Ann", "West", at(5, 9)), ("a", "Ann", "East", at(9)),
                                                 ("b", "Bo", None, at(7))]))
    day = lambda n: dt.date(2024, 1, n)
    orders = [("1", "a", 1, 1.0, day(2), "completed"), ("2", "a", 1, 10.0, day(5), "completed"), ("3", "a", 1, 100.0, day(8), "completed"),
              ("4", "a", 1, 1000.0, day(9), "completed"), ("5", "a", 1, 5000.0, None, "completed"), ("6", "a", 1, 7.0, day(9), "pending"),
              ("7", "b", 2, None, day(1), "completed"), ("8", "c", 1, 1.0, day(1), "completed"), ("9", None, 1, 1.0, day(1), "completed")]
    found = revenue_by_region_when_ordered(spark.createDataFrame(orders, ORDERS), versions)
    assert {tuple(r) for r in found.collect()} == {
        ("North", 1, 1.0, 1.0), ("West", 2, 110.0, 55.0), ("East", 2, 6000.0, 3000.0), (None, 1, None, None)}


def test_anonymised_values_leave_no_file(spark):
    root = tempfile.mkdtemp(prefix="salesmart-anonymise-")
    ensure_namespace(spark, "anon_a", f"{root}/_catalog")
    stored = StoredView(spark, "anon_a.customers", f"{root}/customers")
    stored.replace(_buyers(spark, [("a", "Ann", "North", at(1)), ("b", "Bo", "East", at(1)), ("b", "Bo", "West", at(2)), (None, "No", "East", at(1))]))
    orders = spark.createDataFrame([("1", "a", 1, 1.0, dt.date(2025, 3, 1), "pending")], ORDERS)
    assert anonymise_inactive(stored, orders, "2025-01-01") == []
    left = stored.live()
    assert sorted((tuple(r)[:4] for r in stored.read().collect()), key=str) == [
        ("a", "Ann", None, "North"), ("b", None, None, "East"), ("b", None, None, "West"), (None, "No", None, "East")]
    assert list_names(spark, stored.root) == [left]
    anonymise_inactive(stored, orders, "2025-01-01")
    assert stored.live() == left
