"""From delivered files to marts. All files are made up for the tests, including the damaged lines."""

from __future__ import annotations

import os
import tempfile

from salesmart import schemas
from salesmart.plans.deliveries import DeliveredSales
from salesmart.session import LISTING_TASKS_CONF, materialize
from salesmart.sources.catalog import declare_sources
from salesmart.sources.delimited import numbered_lines, parse_feed_lines
from pyspark.sql import functions as F

HEADER = "any header"


def _send(folder: str, name: str, *lines: str, at: int = 0) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as file:
        file.write("\n".join(lines) + "\n" * bool(lines))
    os.utime(path, (1_700_000_000 + at, 1_700_000_000 + at))


def _sales(spark, tag: str) -> tuple[DeliveredSales, dict[str, str]]:
    root = tempfile.mkdtemp(prefix="salesmart-delivered-")
    folders = {feed: f"{root}/landing/{feed}" for feed in schemas.FEEDS}
    _send(folders["customers"], "dt=1/a+b c.csv", HEADER, "C1,Ann,,North,2024-1-5", "C2,Bo,,East,")
    _send(folders["products"], "dt=1/p.csv", HEADER, "P1,Lamp,9.5,Furniture")
    _send(folders["orders"], "dt=1/p.csv", HEADER, "O1,C1,P1,1,10,2024-01-01,completed", "O2,C2,P1,1,5,2024-01-02,pending",
          "", ",C1,P1,1,99,2024-01-01,completed\r", "O3,C1,P1,1,20,2024-02-01,completed")
    return DeliveredSales(spark, folders, f"{root}/tables", f"del_{tag}", f"del_{tag}_marts"), folders


def _trend(spark, tag: str) -> dict:
    return {r.month: (r.total_orders, r.total_revenue) for r in spark.table(f"del_{tag}_marts.monthly_trend").collect()}


def test_files_count_once_and_later_rows_win(spark):
    sales, folders = _sales(spark, "a")
    assert sales.run() and _trend(spark, "a") == {"2024-01": (1, 10.0), "2024-02": (1, 20.0)}
    assert [(r.file_name, r.line_no, r.unit_price) for r in spark.table("del_a.orders_without_id").collect()] == [("dt=1/p.csv", 5, 99.0)]
    live = sales.marts.stored.live()
    assert not sales.run() and sales.marts.stored.live() == live
    _send(folders["orders"], "dt=2/p.csv", HEADER, "O2,C2,P1,1,5,2024-01-02,completed", "O1,C1,P1,1,10,2024-01-01,cancelled")
    _send(folders["customers"], "dt=2/empty.csv")
    assert sales.run() and _trend(spark, "a") == {"2024-01": (1, 5.0), "2024-02": (1, 20.0)}
    assert {(r.region, r.total_orders) for r in spark.table("del_a_marts.revenue_by_region").collect()} == {("North", 1), ("East", 1)}
    assert not sales.run() and sales.files().count() == 4


def test_a_file_sent_again_replaces_what_it_said(spark):
    sales, folders = _sales(spark, "b")
    _send(folders["orders"], "dt=2/p.csv", HEADER, "O1,C1,P1,3,10,2024-01-01,completed", "O9,C1,P1,1,7,2024-03-01,completed", ",,,,,,x")
    assert sales.run() and _trend(spark, "b") == {"2024-01": (1, 30.0), "2024-02": (1, 20.0), "2024-03": (1, 7.0)}
    _send(folders["orders"], "dt=2/p.csv", HEADER, at=60)
    assert sales.run() and _trend(spark, "b") == {"2024-01": (1, 10.0), "2024-02": (1, 20.0)}
    assert spark.table("del_b.orders_without_id").count() == 1
    assert sales.files().groupBy("feed", "file_name").count().where("count > 1").collect()[0].file_name == "dt=2/p.csv"


def test_ids_go_back_to_rows_of_files_that_stand(spark, monkeypatch):
    for tag, few in (("e", 0), ("f", 1000)):
        monkeypatch.setattr("salesmart.plans.deliveries.FEW_IDS", few)
        sales, folders = _sales(spark, tag)
        _send(folders["orders"], "dt=2/p.csv", HEADER, "O1,C1,P1,3,10,2024-01-01,completed", "O3,C1,P1,1,21,2024-02-01,completed",
              "O8,C1,P1,1,8,2024-04-01,completed")
        _send(folders["orders"], "dt=3/p.csv", HEADER, "O8,C1,P1,1,9,2024-04-01,completed", ",C1,P1,1,9,2024-04-01,completed")
        assert sales.run() and _trend(spark, tag) == {"2024-01": (1, 30.0), "2024-02": (1, 21.0), "2024-04": (1, 9.0)}
        # O1 returns to the first file, O3 has a new price, and O8's row in the last file stands.
        _send(folders["orders"], "dt=2/p.csv", HEADER, "O3,C1,P1,1,22,2024-02-01,completed", at=60)
        assert sales.run() and _trend(spark, tag) == {"2024-01": (1, 10.0), "2024-02": (1, 22.0), "2024-04": (1, 9.0)}
        # Both files that named O8 are replaced, one of them naming it again.
        _send(folders["orders"], "dt=3/p.csv", HEADER, at=120)
        _send(folders["orders"], "dt=2/p.csv", HEADER, "O8,C1,P1,1,7,2024-04-01,completed", at=120)
        assert sales.run() and _trend(spark, tag) == {"2024-01": (1, 10.0), "2024-02": (1, 20.0), "2024-04": (1, 7.0)}
        assert spark.table(f"del_{tag}.orders_without_id").count() == 1


def _tasks(spark, group: str, action) -> int:
    """The tasks of all jobs that ``action`` starts."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = {stage for job in status.getJobIdsForGroup(group) for stage in status.getJobInfo(job).stageIds}
    return sum(info.numTasks for info in map(status.getStageInfo, stages) if info)


def test_many_folders_are_listed_by_few_tasks(spark):
    root = tempfile.mkdtemp(prefix="salesmart-listed-")
    for i in range(300):
        _send(f"{root}/orders", f"dt={i}/p.csv", HEADER, f"O{i},C1,P1,1,10,2024-01-01,completed")
    before = spark.conf.get(LISTING_TASKS_CONF)
    sales = DeliveredSales(spark, {"orders": f"{root}/orders"}, f"{root}/tables", "del_many", "del_many_marts")
    assert _tasks(spark, "declare", sales.declare) < 100
    assert _tasks(spark, "list", sales._new_files) < 100
    assert spark.conf.get(LISTING_TASKS_CONF) == before and spark.table("del_many.orders").count() == 300


def test_a_stopped_run_is_taken_up(spark, monkeypatch):
    sales, _ = _sales(spark, "c")
    sales.declare()
    batch = sales.take_in()
    sales.merge("orders", batch)
    assert sales.take_in() is None and sales.run() and _trend(spark, "c")["2024-02"] == (1, 20.0)


def test_tables_read_by_name_follow_the_feed_rules(spark):
    root = tempfile.mkdtemp(prefix="salesmart-named-")
    fields = ["2024", "2024-03", "2024-3-5", " 2024-03-05 ", "2024-02-30", "2024-03-05T10:00", "", "\\N", "05/03/2024"]
    numbers = ["1", "+2", " 3", "1.5", "99999999999", "", "x", "-4", "0"]
    prices = ["1", "1e3", " 2.5 ", "NaN", ".5", "1,5", "x", "", "\\N"]
    lines = [HEADER, *(f"O{i},C 1 ,\\N,{n},{p},{d},a" for i, (n, p, d) in enumerate(zip(numbers, prices, fields)))]
    _send(f"{root}/orders", "p.csv", *lines)
    for _ in range(2):
        names = declare_sources(spark, "named_a", {"orders": f"{root}/orders"}, schemas.FEEDS, location=f"{root}/_catalog")
    rows = spark.createDataFrame([("orders", "p.csv", i, line) for i, line in enumerate(lines, 1)],
                                 "feed string, file_name string, line_no int, line string")
    wanted = parse_feed_lines(rows, "orders").drop("file_name", "line_no")
    assert sorted(map(str, spark.table(names["orders"]).collect())) == sorted(map(str, wanted.collect()))


def test_large_files_are_numbered_in_parts(spark):
    root = tempfile.mkdtemp(prefix="salesmart-lines-")
    for name, count in (("a", 3000), ("b", 1), ("c", 700)):
        _send(root, name, *(f"{name}{i}" for i in range(1, count + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = materialize(spark.read.text(root).select(
            F.regexp_extract("_metadata.file_path", "([^/]*)$", 1).alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert lines.select("file_name", "block").distinct().count() > 5
    found = numbered_lines(lines).collect()
    assert len(found) == 3701 and all(r.line == f"{r.file_name}{r.line_no}" for r in found)
