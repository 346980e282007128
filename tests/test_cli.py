"""The command-line entry point lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

import tempfile

from table_checks import data_dir
from salesmart.__main__ import available_jobs, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "revenue_by_region" in out and "full_refresh" in out
    assert len(available_jobs()) >= 70


def test_run_writes_the_result(spark):
    out = tempfile.mkdtemp(prefix="salesmart-cli-") + "/rbr"
    assert main(["revenue_by_region", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["region", "total_orders", "total_revenue", "avg_order_value"]
