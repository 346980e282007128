"""The incremental daily run: merge the newly landed order rows into current orders and keep
the monthly trend of current orders up to date.

Each run writes one new folder, ``runs/<stamp>/``, and nothing else:

* ``orders`` — the current rows of the order months that the run touched;
* ``months`` — these months; a month's live rows and trend are those of the latest run that lists it;
* ``trend`` — the monthly trend of completed orders for these months;
* ``days`` — the landing days done.

An empty file ``done/<stamp>`` commits all of it at once. Readers look only at committed runs, so a run
that stopped anywhere before has changed nothing and is simply started again.

A run takes landing days that are over: rows may still land on the current day. It reads only the rows
of new days (the filter on ``loaded_at`` reaches the Parquet scan), once.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import is_completed, money, month_of, order_amount, utc_day
from salesmart.operators.analysis import latest_rows
from salesmart.session import ensure_checkpoint_dir, list_names, materialize, new_run_id, touch

TREND_SCHEMA = "month string, total_orders long, revenue double, stamp string"
DAYS_SCHEMA = "day date, run_id string, rows long, finished_at timestamp"


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def _read(spark: SparkSession, state: str, part: str, schema: str | T.StructType, stamps: list[str]) -> DataFrame:
    folders = [f"{state}/runs/{stamp}/{part}" for stamp in stamps]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def committed_runs(spark: SparkSession, state: str) -> list[str]:
    return sorted(list_names(spark, f"{state}/done"))


def done_days(spark: SparkSession, state: str) -> DataFrame:
    return _read(spark, state, "days", DAYS_SCHEMA, committed_runs(spark, state))


def last_done_day(spark: SparkSession, state: str) -> dt.date | None:
    return done_days(spark, state).agg(F.max("day")).first()[0]


def _live(spark: SparkSession, state: str, part: str, schema: str | T.StructType) -> DataFrame:
    """Rows of ``part`` from the latest committed run of each month."""
    runs = _read(spark, state, "months", "stamp string, month string", committed_runs(spark, state))
    live = [tuple(r) for r in runs.groupBy("month").agg(F.max("stamp").alias("stamp")).collect()]
    rows = _read(spark, state, part, schema, sorted({stamp for _, stamp in live}))
    # One row per order month: a calendar-bounded list, safe to broadcast.
    pointer = F.broadcast(spark.createDataFrame(live, "live_month string, live_stamp string"))
    cond = [rows["month"].eqNullSafe(pointer["live_month"]), rows["stamp"] == pointer["live_stamp"]]
    return rows.join(pointer, cond, "left_semi").drop("stamp")


def read_current_orders(spark: SparkSession, state: str, schema: T.StructType) -> DataFrame:
    """The current row of every order seen so far, with its order ``month``."""
    text = lambda name: T.StructField(name, T.StringType())
    return _live(spark, state, "orders", T.StructType([*schema.fields, text("month"), text("stamp")]))


def new_rows(purchases: DataFrame, after: dt.date | None, through: dt.date) -> DataFrame:
    """Rows that landed after the day ``after`` and up to the day ``through``."""
    rows = purchases.where(F.col("loaded_at") < F.lit(_midnight(through + dt.timedelta(days=1))))
    return rows if after is None else rows.where(F.col("loaded_at") >= F.lit(_midnight(after + dt.timedelta(days=1))))


def run(spark: SparkSession, purchases_path: str, state: str, through: dt.date | None = None,
        today: dt.date | None = None) -> list[dt.date]:
    """Process every landing day after the last one done, up to ``through`` (inclusive) and before
    ``today`` (by default the current day in UTC); returns the days processed."""
    ensure_checkpoint_dir(spark)
    purchases = spark.read.parquet(purchases_path)
    over = (today or dt.datetime.now(dt.timezone.utc).date()) - dt.timedelta(days=1)
    rows = materialize(new_rows(purchases, last_done_day(spark, state), min(through or over, over)))
    run_id = new_run_id()
    per_day = materialize(rows.groupBy(utc_day("loaded_at").alias("day")).agg(F.count(F.lit(1)).alias("rows")))
    days = sorted(r["day"] for r in per_day.collect())
    if not days:
        return []
    stamp = f"{time.time_ns():020d}-{run_id}"
    out = f"{state}/runs/{stamp}"
    current = read_current_orders(spark, state, purchases.schema)
    ids = rows.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    previous = materialize(current.join(ids, "order_id", "left_semi"))
    merged = materialize(latest_rows(previous.drop("month").unionByName(rows), "order_id")
                         .withColumn("month", month_of("order_date")))
    touched = materialize(previous.select("month").unionByName(merged.select("month")).distinct())
    in_touched = current.join(touched, current["month"].eqNullSafe(touched["month"]), "left_semi")
    rewritten = in_touched.join(merged.select("order_id"), "order_id", "left_anti").unionByName(merged)
    stamped = F.lit(stamp).alias("stamp")

    def write(part: str, frame: DataFrame) -> None:
        frame.write.mode("errorifexists").option("compression", "snappy").parquet(f"{out}/{part}")

    write("orders", rewritten.select("*", stamped))
    # The trend reads the rows as written; nobody else sees them before the run is committed.
    trend = (spark.read.schema(rewritten.schema).parquet(f"{out}/orders").where(is_completed()).groupBy("month")
             .agg(F.count("order_id").alias("total_orders"), F.sum(order_amount()).alias("revenue")))
    write("months", touched.select(stamped, "month"))
    write("trend", trend.select("*", stamped))
    write("days", per_day.select("day", F.lit(run_id).alias("run_id"), "rows", F.current_timestamp().alias("finished_at")))
    touch(spark, f"{state}/done/{stamp}")
    return days


def published_trend(spark: SparkSession, state: str) -> DataFrame:
    """The monthly trend of current completed orders as of the last committed run."""
    return _live(spark, state, "trend", TREND_SCHEMA).select("month", "total_orders", money("revenue").alias("total_revenue"))


def landing_days(spark: SparkSession, purchases_path: str) -> list[dt.date]:
    """All landing days present in the order rows, oldest first."""
    rows = spark.read.parquet(purchases_path).select(utc_day("loaded_at").alias("d")).distinct()
    return sorted(r["d"] for r in rows.collect())


# Reference SQL (DuckDB dialect): the trend of current completed orders after the last run.
INCREMENTAL_REFRESH_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, customer_id DESC NULLS LAST,
             product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
             order_date DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM purchases WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT strftime(order_date, '%Y-%m') AS month, COUNT(order_id) AS total_orders,
       ROUND(SUM(quantity * unit_price), 2) AS total_revenue
FROM cur WHERE status = 'completed' GROUP BY 1
"""
