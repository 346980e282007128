"""Marts kept current from changes, and lookups by customer. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from table_checks import assert_same_rows
from salesmart.operators.analysis import latest_rows
from salesmart.plans import lookup
from salesmart.plans.changes import ChangingMarts
from salesmart.plans.refresh import MART_NAMES, marts_from_base
from salesmart.operators import marts
from salesmart.sources.catalog import ensure_namespace

ORDERS = ("order_id string, customer_id string, product_id string, quantity int, unit_price double, order_date date, status string, "
          "loaded_at timestamp")
BUYERS = "customer_id string, region string, loaded_at timestamp"
GOODS = "product_id string, product_name string, category string, loaded_at timestamp"


def _deliveries(runs: int):
    pick = random.Random(3)
    for run in range(runs):
        at = lambda: dt.datetime(2024, 1 + run, pick.randint(1, 28), tzinfo=dt.timezone.utc)
        orders = [(pick.choice([f"O{pick.randint(0, 25)}", None]), f"C{pick.randint(0, 4)}", f"P{pick.randint(0, 3)}", pick.choice([1, 2, None]),
                   pick.choice([5.25, 9.99, None]), pick.choice([dt.date(2024, pick.randint(1, 4), 1), None]),
                   pick.choice(["completed", "pending"]), at()) for _ in range(30)]
        yield (orders + orders[:3], [(f"C{pick.randint(0, 4)}", pick.choice(["North", "East", None]), at()) for _ in range(4)],
               [(f"P{pick.randint(0, 3)}", "Lamp", pick.choice(["Furniture", None]), at()) for _ in range(3)])


def test_marts_equal_a_full_rebuild_after_every_run(spark):
    root = tempfile.mkdtemp(prefix="salesmart-changes-")
    ensure_namespace(spark, "chg_a", f"{root}/_catalog")
    seen: tuple[list, list, list] = ([], [], [])
    changing = ChangingMarts(spark, "chg_a", root, spark.createDataFrame([], ORDERS).schema)
    for run, delivery in enumerate(_deliveries(3), 1):
        for known, rows in zip(seen, delivery):
            known.extend(rows)
        new = [spark.createDataFrame(rows, schema) for rows, schema in zip(delivery, (ORDERS, BUYERS, GOODS))]
        assert changing.run(run, *new) and not changing.run(run, *new)
        orders, buyers, goods = (latest_rows(spark.createDataFrame(rows, schema), key) for rows, schema, key in zip(
            seen, (ORDERS, BUYERS, GOODS), ("order_id", "customer_id", "product_id")))
        whole = marts_from_base(marts.mart_base(orders), buyers, goods)
        for name in MART_NAMES:
            assert_same_rows(spark.table(f"chg_a.{name}").collect(), whole[name].collect())


def test_a_stopped_run_is_taken_up(spark):
    root = tempfile.mkdtemp(prefix="salesmart-changes-")
    ensure_namespace(spark, "chg_b", f"{root}/_catalog")
    changing = ChangingMarts(spark, "chg_b", root, spark.createDataFrame([], ORDERS).schema)
    row = ("O1", "C1", "P1", 1, 5.0, None, "completed", dt.datetime(2024, 1, 1))
    new = (spark.createDataFrame([row], ORDERS), spark.createDataFrame([("C1", "North", row[-1])], BUYERS), spark.createDataFrame([], GOODS))
    changing._log_changes(1, new[0])
    assert changing.run(1, *new) and [tuple(r) for r in spark.table("chg_b.revenue_by_region").collect()] == [("North", 1, 5.0, 5.0)]


def test_lookups_read_one_folder(spark):
    rows = [(f"C{i % 40}", i) for i in range(4000)] + [("C7", None), ("c7", 1), ("C7 ", 1), (None, 1)] + [("big", i) for i in range(2000)]
    path = tempfile.mkdtemp(prefix="salesmart-lookup-") + "/orders"
    table = spark.createDataFrame(rows, "customer_id string, n int")
    lookup.store_by_customer(table, path, 16)
    files = len(spark.read.parquet(path).inputFiles())
    for customer in ("C7", "big", "nobody"):
        found = lookup.orders_of(spark, path, customer, 16)
        assert_same_rows(found.collect(), [r for r in rows if r[0] == customer])
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        assert scan.metrics().get("numPartitions").get().value() <= 1
        assert scan.metrics().get("numFiles").get().value() <= files / 8
        assert f"EqualTo(customer_id,{customer})" in scan.toString()
