"""Versions under one name and releases of all marts. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart.plans.releases import MartReleases
from salesmart.plans.stored_view import StoredView
from salesmart.session import list_names
from salesmart.sources.catalog import ensure_namespace

ORDERS = "order_id string, customer_id string, product_id string, quantity int, unit_price double, order_date date, status string"


def _root(spark, namespace: str) -> str:
    root = tempfile.mkdtemp(prefix="salesmart-release-")
    ensure_namespace(spark, namespace, f"{root}/_catalog")
    return root


def _rows(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "x int")


def _seen(view: StoredView) -> list[int]:
    return sorted(r["x"] for r in view.read().collect())


def test_replace_restore_and_expire(spark):
    view = StoredView(spark, "sv_a.t", _root(spark, "sv_a") + "/t")
    assert view.live() is None and view.expire(1) == ([], [])
    first, second, third = (view.replace(_rows(spark, n), source=str(n)) for n in (1, 2, 3))
    assert _seen(view) == [3] and view.notes()["source"] == "3"
    assert view.restore() == second and view.restore() == first and _seen(view) == [1]
    with pytest.raises(ValueError):
        view.restore()
    # The live version stays though it is the oldest, and the newest is kept beside it.
    assert view.expire(1) == ([second], [])
    assert _seen(view) == [1] and view.published() == [first, third]
    assert view.expire(1) == ([], []) and sorted(list_names(spark, view.root)) == [first, third]
    view.replace(_rows(spark, 4))
    assert view.restore() == first


def test_failed_writes_change_nothing_and_are_removed(spark):
    view = StoredView(spark, "sv_b.t", _root(spark, "sv_b") + "/t")
    live = view.replace(_rows(spark, 1))
    with pytest.raises(Exception):
        view.replace(_rows(spark, 0).select(F.raise_error(F.lit("stop")).cast("int").alias("x")))
    assert _seen(view) == [1]
    view.expire(1)
    assert list_names(spark, view.root) == [live]


def test_versions_of_earlier_sessions_are_named_not_deleted(spark):
    root = _root(spark, "sv_c") + "/t"
    old = StoredView(spark, "sv_c.t", root).replace(_rows(spark, 1))
    view = StoredView(spark, "sv_c.t", root)
    view.replace(_rows(spark, 2))
    assert view.expire(1) == ([], [old])
    assert old in list_names(spark, root) and view.published() == [view.live()]


def _sales(spark, n):
    day = dt.date(2024, 1, 5)
    orders = [(f"O{i}", "C1", "P1", 2, 5.0, day, "completed") for i in range(n)]
    return (spark.createDataFrame(orders, ORDERS), spark.createDataFrame([("C1", "North")], "customer_id string, region string"),
            spark.createDataFrame([("P1", "Lamp", "Furniture")], "product_id string, product_name string, category string"))


def test_marts_switch_together_and_losses_are_refused(spark):
    releases = MartReleases(spark, "rel_a", _root(spark, "rel_a"))
    assert releases.publish_checked(*_sales(spark, 3))
    before = releases.summary()
    assert before == [("revenue_by_region", 1, 30.0), ("revenue_by_product", 1, 30.0), ("monthly_trend", 1, 30.0)]
    assert not releases.publish_checked(*_sales(spark, 2)) and releases.summary() == before
    assert [(r.new_orders, r.live_orders) for r in releases.refusals().collect()] == [(2, 3)]
    assert releases.publish_checked(*_sales(spark, 3)) and releases.publish_checked(*_sales(spark, 4))
    assert [tuple(r) for r in spark.table("rel_a.revenue_by_product").collect()] == [("P1", "Lamp", "Furniture", 8, 40.0)]
    releases.stored.restore()
    assert releases.summary() == before


def test_empty_marts_can_be_published(spark):
    releases = MartReleases(spark, "rel_b", _root(spark, "rel_b"))
    assert releases.publish_checked(*_sales(spark, 0))
    assert [(name, rows) for name, rows, _ in releases.summary()] == [
        ("revenue_by_region", 0), ("revenue_by_product", 0), ("monthly_trend", 0)]


def test_reading_one_mart_filters_the_scan(spark):
    releases = MartReleases(spark, "rel_c", _root(spark, "rel_c"))
    releases.publish(*_sales(spark, 1))
    plan = spark.table("rel_c.monthly_trend")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(table_name,monthly_trend)" in plan
