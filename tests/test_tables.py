"""Maintained tables: merge-by-latest semantics, partition rewrites, validation split.

The order rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from salesmart.plans import tables

SCHEMA = "order_id string, status string, loaded_at timestamp"
T0, T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)


def test_merge_latest_wins_and_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="salesmart-merge-")
    first = spark.createDataFrame([("O1", "pending", T0), ("O2", "pending", T0), (None, "x", T2)], SCHEMA)
    tables.merge_latest(spark, path, first, "order_id")
    newer = spark.createDataFrame([("O1", "completed", T1)], SCHEMA)
    tables.merge_latest(spark, path, newer, "order_id")
    older = spark.createDataFrame([("O1", "cancelled", T0)], SCHEMA)
    tables.merge_latest(spark, path, older, "order_id")
    v = tables.merge_latest(spark, path, newer, "order_id")
    got = sorted(tuple(r) for r in spark.read.parquet(v).collect())
    assert got == [("O1", "completed", T1), ("O2", "pending", T0)]


def test_merge_over_a_changed_version_is_refused(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="salesmart-merge-")
    rows = spark.createDataFrame([("O1", "pending", T0)], SCHEMA)
    live = tables.merge_latest(spark, path, rows, "order_id")
    seen = iter([live, "a version that another merge committed"])
    with monkeypatch.context() as m:
        m.setattr(tables, "current_version", lambda spark, path: next(seen))
        with pytest.raises(RuntimeError):
            tables.merge_latest(spark, path, rows, "order_id")
    assert tables.current_version(spark, path) == live


def test_replace_by_key_skips_committed_batches(spark):
    path = tempfile.mkdtemp(prefix="salesmart-replace-")
    rows = spark.createDataFrame([("2024-01", 1), (None, 2)], "month string, n long")
    assert tables.replace_by_key(spark, path, rows, ["month"], "000000000001")
    assert not tables.replace_by_key(spark, path, rows, ["month"], "000000000001")
    update = spark.createDataFrame([(None, 5)], "month string, n long")
    assert tables.replace_by_key(spark, path, update, ["month"], "000000000002")
    got = sorted((tuple(r) for r in tables.read_current(spark, path, "month string, n long").collect()), key=str)
    assert got == [("2024-01", 1), (None, 5)]


def test_rewrite_months_touches_only_those_partitions(spark):
    path = tempfile.mkdtemp(prefix="salesmart-months-") + "/t"
    rows = spark.createDataFrame([("O1", dt.date(2025, 11, 2)), ("O2", dt.date(2025, 12, 1)),
                                  ("O3", dt.date(2024, 1, 1)), ("O4", None)], "order_id string, order_date date")
    fixed = spark.createDataFrame([("O1", dt.date(2025, 11, 2)), ("O5", dt.date(2025, 11, 3))],
                                  "order_id string, order_date date")
    tables.write_by_month(rows, path, rewrite=["2025-11", "2025-12"], rewrite_rows=fixed)
    got = {r["month"]: r["rows"] for r in tables.rows_per_month(spark, path).collect()}
    assert got == {"2025-11": 2, "2024-01": 1, None: 1, "2025-12": 1}


def test_split_validated_keeps_every_row(spark):
    out = tempfile.mkdtemp(prefix="salesmart-split-") + "/v"
    rows = spark.createDataFrame([("O1", []), ("O2", ["bad_status"]), ("O3", [])], "order_id string, reasons array<string>")
    folders = tables.split_validated(rows, out)
    counts = {r["table"]: r["rows"] for r in tables.split_counts(spark, folders).collect()}
    assert counts == {"clean": 2, "quarantine": 1}
    assert [r["order_id"] for r in spark.read.parquet(folders["quarantine"]).collect()] == ["O2"]
