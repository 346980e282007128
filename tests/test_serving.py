"""Ad hoc SQL: read-only queries run, everything else is refused, results are capped.

The order rows are made up for the tests."""

from __future__ import annotations

import tempfile

import pytest

from salesmart.plans import serving
from salesmart.sources.catalog import ensure_namespace, register_source
from salesmart import schemas


@pytest.fixture(scope="module")
def served(spark):
    root = tempfile.mkdtemp(prefix="salesmart-serve-")
    ensure_namespace(spark, "srv_raw", f"{root}/raw")
    path = f"{root}/orders"
    spark.createDataFrame([(f"O{i}", "C1", "P1", 1, 2.0, None, "completed" if i % 2 else "pending")
                           for i in range(30)], schemas.ORDERS).write.parquet(path)
    register_source(spark, "srv_raw.orders", path, schemas.ORDERS, fmt="parquet")
    views = serving.serve_raw_views(spark, "srv_view", {"orders": "srv_raw.orders"}, location=f"{root}/views")
    views = serving.serve_raw_views(spark, "srv_view", {"orders": "srv_raw.orders"}, location=f"{root}/views")
    return views


def test_query_runs_with_parameters(spark, served):
    df = serving.run_sql(spark, "SELECT COUNT(*) AS n FROM srv_view.orders WHERE status = :s", {"s": "completed"})
    assert df.collect()[0]["n"] == 15


@pytest.mark.parametrize("sql", ["DROP TABLE srv_raw.orders", "CREATE TABLE x (a INT)",
                                 "SELECT 1; DROP TABLE srv_raw.orders", "INSERT INTO srv_raw.orders SELECT * FROM srv_raw.orders"])
def test_commands_are_refused(spark, served, sql):
    with pytest.raises(serving.QueryRejected):
        serving.run_sql(spark, sql)
    assert spark.table("srv_raw.orders").count() == 30


def test_fetch_caps_and_reports_errors(spark, served):
    out = serving.fetch(spark, "SELECT order_id FROM srv_view.orders", max_rows=10)
    assert out["row_count"] == 10 and out["truncated"] is True and len(out["results"]) == 10
    empty = serving.fetch(spark, "SELECT order_id FROM srv_view.orders WHERE 1 = 0")
    assert empty == {"results": [], "row_count": 0, "truncated": False}
    assert "error" in serving.fetch(spark, "SELECT nope FROM srv_view.orders")
    assert "error" in serving.fetch(spark, "SELEC broken")
    assert "error" in serving.fetch(spark, "SELECT 1 / 0")


def test_fetched_frames_say_what_was_cut_or_went_wrong(spark, served):
    cut = serving.fetch_frame(spark, "SELECT order_id FROM srv_view.orders", max_rows=10).collect()
    assert len(cut) == 10 and all(r.truncated and r.error is None for r in cut)
    failed = serving.fetch_frame(spark, "SELECT 1 / (quantity - 1) AS x FROM srv_view.orders").collect()
    assert len(failed) == 1 and "DIVIDE_BY_ZERO" in failed[0].error and failed[0].record is None
