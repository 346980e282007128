"""Merging the small files of an order history. All orders are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from salesmart.plans.landed_history import LandedHistory
from salesmart.session import new_run_dir, path_exists
from salesmart.sources.catalog import ensure_namespace

ORDERS = "order_id string, quantity int, unit_price double, loaded_at timestamp"


def _day(spark, month, day, ids):
    when = None if month is None else dt.datetime(2024, month, day, 23, 30, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, None if i is None else 2, 1.5, when) for i in ids], ORDERS).coalesce(1)


def _history(spark):
    root, namespace = new_run_dir(spark, "landed"), f"landed_{uuid.uuid4().hex}"
    ensure_namespace(spark, namespace, f"{root}/_catalog")
    return LandedHistory(spark, f"{namespace}.orders", root)


def _rows(history):
    return sorted(map(str, history.spark.table(history.name).collect()))


def _files(history):
    return {r.month: (r.rows, r.files) for r in history.files().collect()}


def test_small_files_become_one_and_new_ones_join_them(spark):
    history = _history(spark)
    for month, day, ids in [(1, 1, "aab"), (1, 2, [None, None, "c"]), (1, 31, "a"), (2, 1, "d"), (None, 0, "e")]:
        history.add(_day(spark, month, day, ids))
    before = _rows(history)
    assert _files(history) == {"2024-01": (7, 3), "2024-02": (1, 1), "undated": (1, 1)}
    old = history._folder("2024-01")
    assert history.merge() == ["2024-01"] and path_exists(spark, old)
    assert history.clean() == [] and not path_exists(spark, old)
    assert _rows(history) == before and _files(history)["2024-01"] == (7, 1)
    assert history.merge() == []

    history.add(_day(spark, 1, 20, "z"))
    assert _files(history)["2024-01"] == (8, 2)
    later = LandedHistory(spark, history.name, history.root)
    replaced = later._folder("2024-01")
    assert later.merge() == ["2024-01"] and later.clean() == [replaced]
    assert path_exists(spark, replaced) and len(_rows(later)) == 10 and _files(later)["2024-01"] == (8, 1)


def test_large_months_get_several_files(spark):
    history = _history(spark)
    history.add(spark.range(0, 20000, 1, 12).select(F.sha2(F.col("id").cast("string"), 256).alias("order_id"), F.lit(1).alias("quantity"),
                                                    F.lit(1.0).alias("unit_price"), F.lit(dt.datetime(2024, 5, 1)).alias("loaded_at")))
    size = history.files().first()["bytes"]
    assert history.merge(size // 3 + 1) == ["2024-05"] and _files(history) == {"2024-05": (20000, 3)}
    assert history.merge(size // 3 + 1) == []


def test_a_failed_merge_changes_nothing(spark, monkeypatch):
    history = _history(spark)
    history.add(_day(spark, 3, 1, "ab"))
    history.add(_day(spark, 3, 2, "c"))
    before, folder = _rows(history), history._folder("2024-03")
    counted = history.files().withColumn("rows", F.col("rows") + 1)
    with monkeypatch.context() as patch:
        patch.setattr(history, "files", lambda: counted)
        with pytest.raises(RuntimeError):
            history.merge()
    assert _rows(history) == before and history._folder("2024-03") == folder
    failed = [path for path in history._made if path != folder]
    assert failed and history.clean() == [] and not any(path_exists(spark, path) for path in failed)
    assert history.merge() == ["2024-03"] and _rows(history) == before
