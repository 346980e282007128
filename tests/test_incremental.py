"""The incremental daily run against the batch answer (rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from salesmart.operators import analysis, marts
from salesmart.plans import incremental

SCHEMA = ("order_id string, customer_id string, product_id string, quantity int, unit_price double, "
          "order_date date, status string, loaded_at timestamp")


def _at(day: int, hour: int = 10) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


ROWS = [
    ("O1", "C1", "P1", 1, 10.0, dt.date(2024, 3, 1), "pending", _at(1)),
    ("O2", "C1", "P1", 2, 5.0, dt.date(2024, 2, 27), "completed", _at(1)),
    ("O1", "C1", "P1", 1, 10.0, dt.date(2024, 3, 1), "completed", _at(2)),
    ("O3", "C2", "P2", 1, 7.5, None, "completed", _at(2)),
    (None, "C2", "P2", 9, 9.0, dt.date(2024, 3, 2), "completed", _at(2)),
    ("O2", "C1", "P1", 2, 5.0, dt.date(2024, 2, 27), "cancelled", _at(3)),
    ("O1", "C1", "P1", 1, 10.0, dt.date(2024, 3, 1), "pending", _at(1, 9)),
    ("O4", "C3", "P1", 3, 2.0, dt.date(2024, 1, 5), "completed", _at(4)),
    ("O4", "C3", "P1", 3, 2.0, dt.date(2024, 1, 5), "completed", _at(4)),
]


def _source(spark) -> str:
    path = tempfile.mkdtemp(prefix="salesmart-incr-src-") + "/purchases"
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(path)
    return path


def _batch(spark):
    current = analysis.latest_rows(spark.createDataFrame(ROWS, SCHEMA), "order_id")
    return sorted((tuple(r) for r in marts.monthly_trend(current).collect()), key=str)


def test_daily_runs_equal_batch(spark):
    src = _source(spark)
    state = tempfile.mkdtemp(prefix="salesmart-incr-")
    days = incremental.landing_days(spark, src)
    assert days == [dt.date(2024, 3, d) for d in (1, 2, 3, 4)]
    for day in days:
        assert incremental.run(spark, src, state, through=day) == [day]
    got = sorted((tuple(r) for r in incremental.published_trend(spark, state).collect()), key=str)
    assert got == _batch(spark)


def test_rerun_and_resume(spark):
    src = _source(spark)
    state = tempfile.mkdtemp(prefix="salesmart-incr-")
    incremental.run(spark, src, state, through=dt.date(2024, 3, 2))
    before = sorted((tuple(r) for r in incremental.published_trend(spark, state).collect()), key=str)
    assert incremental.run(spark, src, state, through=dt.date(2024, 3, 2)) == []
    assert sorted((tuple(r) for r in incremental.published_trend(spark, state).collect()), key=str) == before
    assert incremental.run(spark, src, state) == [dt.date(2024, 3, 3), dt.date(2024, 3, 4)]
    got = sorted((tuple(r) for r in incremental.published_trend(spark, state).collect()), key=str)
    assert got == _batch(spark)
    assert sorted(r["day"] for r in incremental.done_days(spark, state).collect()) == \
        [dt.date(2024, 3, d) for d in (1, 2, 3, 4)]


def test_rows_that_land_later_on_the_same_day_are_not_lost(spark):
    path, state = tempfile.mkdtemp(prefix="salesmart-incr-src-") + "/purchases", tempfile.mkdtemp(prefix="salesmart-incr-")
    row = lambda order, hour: (order, "C1", "P1", 1, 4.0, dt.date(2024, 3, 1), "completed", _at(1, hour))
    spark.createDataFrame([row("O1", 10)], SCHEMA).write.parquet(path)
    assert incremental.run(spark, path, state, today=dt.date(2024, 3, 1)) == []
    spark.createDataFrame([row("O2", 18)], SCHEMA).write.mode("append").parquet(path)
    assert incremental.run(spark, path, state, today=dt.date(2024, 3, 2)) == [dt.date(2024, 3, 1)]
    assert [tuple(r) for r in incremental.published_trend(spark, state).collect()] == [("2024-03", 2, 8.0)]


def test_a_stop_at_any_write_changes_nothing(spark, monkeypatch):
    """An order moves from January to February while the run stops."""
    path, state = tempfile.mkdtemp(prefix="salesmart-incr-src-") + "/purchases", tempfile.mkdtemp(prefix="salesmart-incr-")
    row = lambda month, day: ("O1", "C1", "P1", 1, 4.0, dt.date(2024, month, 9), "completed", _at(day))
    spark.createDataFrame([row(1, 1), row(2, 2)], SCHEMA).write.parquet(path)
    incremental.run(spark, path, state, through=dt.date(2024, 3, 1))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "touch", stop)
        with pytest.raises(RuntimeError):
            incremental.run(spark, path, state)
    assert [tuple(r) for r in incremental.published_trend(spark, state).collect()] == [("2024-01", 1, 4.0)]
    assert incremental.run(spark, path, state) == [dt.date(2024, 3, 2)]
    assert [tuple(r) for r in incremental.published_trend(spark, state).collect()] == [("2024-02", 1, 4.0)]


def test_day_filter_reaches_the_scan(spark):
    rows = incremental.new_rows(spark.read.parquet(_source(spark)), dt.date(2024, 3, 1), dt.date(2024, 3, 2))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(loaded_at" in plan and "LessThan(loaded_at" in plan
    assert rows.count() == 3
