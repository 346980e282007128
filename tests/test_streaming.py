"""Streaming upkeep: results after a stop and restart equal the batch answer, with no row
counted twice; late rows of a closed month are diverted. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from salesmart.operators import marts
from salesmart.streaming import ingest, trend

SCHEMA = ("order_id string, customer_id string, product_id string, quantity int, unit_price double, "
          "order_date date, status string, loaded_at timestamp")


def _rows(seed: int, n: int, month: int):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        day = dt.date(2024, month, rnd.randint(1, 28))
        landed = dt.datetime.combine(day, dt.time(12)) + dt.timedelta(days=rnd.choice([0, 1, 1, 2, 40]))
        out.append((f"O{seed}-{i}", f"C{rnd.randint(1, 5)}", "P1", rnd.randint(1, 3), 2.5,
                    day if rnd.random() > 0.05 else None, rnd.choice(["completed", "completed", "pending"]), landed))
    return out


def _deliver(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_monthly_trend_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="salesmart-stream-")
    source, sink, ckpt = f"{root}/in", f"{root}/sink", f"{root}/ckpt"
    waves = [_rows(1, 200, 1), _rows(2, 200, 2), _rows(3, 200, 1)]
    schema = spark.createDataFrame([], SCHEMA).schema
    for wave in waves:
        _deliver(spark, source, wave)
        trend.run_monthly_trend(spark, source, schema, sink, ckpt, max_files=1)
    trend.run_monthly_trend(spark, source, schema, sink, ckpt, max_files=1)
    got = sorted((tuple(r) for r in trend.read_monthly_trend(spark, sink).collect()), key=str)
    batch = marts.monthly_trend(spark.createDataFrame([r for w in waves for r in w], SCHEMA))
    assert got == sorted((tuple(r) for r in batch.collect()), key=str)


def test_landed_days_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="salesmart-landed-")
    source, sink, ckpt = f"{root}/in", f"{root}/sink", f"{root}/ckpt"
    waves = [_rows(4, 150, 3), _rows(5, 150, 3)]
    schema = spark.createDataFrame([], SCHEMA).schema
    for wave in waves:
        _deliver(spark, source, wave)
        trend.run_landed_revenue(spark, source, schema, sink, ckpt)
    got = {r["window_start"]: r["rows"] for r in trend.read_landed_revenue(spark, sink).collect()}
    allrows = [r for w in waves for r in w]
    expect = {}
    for r in allrows:
        day = dt.datetime.combine(r[7].date(), dt.time(0))
        expect[day] = expect.get(day, 0) + 1
    assert got == expect


def test_month_close_diverts_late_rows(spark):
    root = tempfile.mkdtemp(prefix="salesmart-close-")
    source, sink, ckpt = f"{root}/in", f"{root}/sink", f"{root}/ckpt"
    schema = spark.createDataFrame([], SCHEMA).schema
    jan = [(f"A{i}", "C1", "P1", 1, 10.0, dt.date(2024, 1, 10), "completed", dt.datetime(2024, 1, 11)) for i in range(5)]
    march = [(f"B{i}", "C1", "P1", 1, 10.0, dt.date(2024, 3, 10), "completed", dt.datetime(2024, 3, 11)) for i in range(3)]
    late_jan = [("L1", "C1", "P1", 2, 10.0, dt.date(2024, 1, 20), "completed", dt.datetime(2024, 3, 20))]
    for wave in (jan, march, late_jan):
        _deliver(spark, source, wave)
        trend.run_month_close(spark, source, schema, sink, ckpt, max_files=1)
    got = {r["month"]: r for r in trend.read_month_close(spark, sink).collect()}
    assert got["2024-01"]["closed_orders"] == 5 and got["2024-01"]["closed_revenue"] == 50.0
    assert got["2024-01"]["late_orders"] == 1 and got["2024-01"]["late_revenue"] == 20.0
    assert got["2024-01"]["open_orders"] is None and got["2024-03"]["closed_orders"] is None
    assert (got["2024-03"]["open_orders"], got["2024-03"]["open_revenue"]) == (3, 30.0)


def test_month_close_loses_no_completed_row(spark):
    root = tempfile.mkdtemp(prefix="salesmart-close-")
    schema = spark.createDataFrame([], SCHEMA).schema
    rows = []
    for month in range(1, 7):
        ordered = _rows(month, 60, month) + _rows(10 + month, 5, max(month - 2, 1)) + [(None, "C1", "P1", None, 2.5, None, "completed", None)]
        wave = [(*r[:7], dt.datetime(2024, month, 28, i % 24)) for i, r in enumerate(ordered)]
        rows += wave
        _deliver(spark, f"{root}/in", wave)
        trend.run_month_close(spark, f"{root}/in", schema, f"{root}/sink", f"{root}/ckpt")
    got = {r.month: r for r in trend.read_month_close(spark, f"{root}/sink").collect()}
    done = [r for r in rows if r[6] == "completed"]
    for month in {r[5] and r[5].strftime("%Y-%m") for r in done}:
        own, found = [r for r in done if (r[5] and r[5].strftime("%Y-%m")) == month], got[month]
        assert (found.closed_orders or 0) + found.late_orders + (found.open_orders or 0) == sum(r[0] is not None for r in own)
        assert (found.closed_revenue or 0) + found.late_revenue + (found.open_revenue or 0) == sum((r[3] or 0) * r[4] for r in own)
    assert got[None].closed_orders is None and got["2024-01"].closed_orders and got["2024-01"].late_orders and got["2024-06"].open_orders


def test_ingest_takes_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="salesmart-ingest-")
    landing, table, ckpt = f"{root}/landing", f"{root}/table", f"{root}/ckpt"
    from salesmart import schemas
    import os
    os.makedirs(landing)
    for i in range(3):
        with open(f"{landing}/part-{i}.csv", "w") as fh:
            fh.write("product_id,product_name,unit_price,category\n" + f"P{i},Lamp,1.5,Furniture\n\nQ{i},\\N,x,\n")
        ingest.ingest_feed(spark, landing, table, ckpt, schemas.PRODUCTS)
    with open(f"{landing}/part-header-only.csv", "w") as fh:
        fh.write("product_id,product_name,unit_price,category\n")
    ingest.ingest_feed(spark, landing, table, ckpt, schemas.PRODUCTS)
    ingest.ingest_feed(spark, landing, table, ckpt, schemas.PRODUCTS)
    out = ingest.ingested_summary(spark, {"products": table}).collect()[0]
    assert (out["files"], out["rows"]) == (4, 6)
    names = spark.read.parquet(table).where(F.col("product_id") == "Q1").select("product_name", "unit_price").collect()
    assert [tuple(r) for r in names] == [(None, None)]
