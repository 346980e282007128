"""Physical plans: filters reach the scan, columns are pruned, no Python or Cartesian steps."""

from __future__ import annotations

import inspect

import pytest

from table_checks import data_dir
from salesmart import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = sorted(name for name, fn in vars(jobs).items()
                    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                    and name not in ("incremental_refresh",))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_no_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_status_filter_pushed_and_columns_pruned(spark):
    text = plan_text(jobs.revenue_by_region(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)" in text
    assert "ReadSchema: struct<order_id:string,customer_id:string,quantity:int,unit_price:double,status:string>" in text
    assert "ReadSchema: struct<customer_id:string,region:string>" in text


def test_fact_aggregated_before_join(spark):
    text = plan_text(jobs.revenue_by_region(spark, data_dir("sf0.001")))
    scan = text.index("purchases.parquet")
    join = text.rfind("Join", 0, scan)
    agg = text.rfind("HashAggregate(keys=[customer_id", join, scan)
    assert agg > join, "per-customer aggregate should sit between the join and the fact scan"
