"""Streaming marts over order rows as they land.

The monthly trend and the per-landing-day totals are running aggregates kept in Spark's state
store, emitted in update mode. Each micro-batch's updated groups are merged into a versioned
sink table by key; the merge is committed under the batch id, so a batch replayed after a
restart is recognised and not applied twice. Offsets and state live in the checkpoint folder, so
a stopped query resumes where it left off without missing or double-counting rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from salesmart.functions import is_completed, money, month_of, order_amount
from salesmart.plans.tables import read_current, replace_by_key

# Per-group state code below runs on executors; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _upsert_sink(path: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The merge reads the batch twice; kept, its stateful step runs once.
        batch = batch.persist()
        try:
            replace_by_key(batch.sparkSession, path, batch, keys, f"{batch_id:012d}")
        finally:
            batch.unpersist()
    return write


def _run(stream: DataFrame, sink_path: str, checkpoint: str, keys: list[str]) -> None:
    query = (stream.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_upsert_sink(sink_path, keys))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_orders_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Order rows arriving as Parquet files in ``source``, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def monthly_trend_updates(orders: DataFrame) -> DataFrame:
    """Running completed-order count and revenue per order month (no row dropped for lateness)."""
    return (orders.where(is_completed()).groupBy(month_of("order_date").alias("month"))
            .agg(F.count("order_id").alias("total_orders"), F.sum(order_amount()).alias("revenue")))


def run_monthly_trend(spark: SparkSession, source: str, schema: T.StructType, sink_path: str, checkpoint: str,
                      max_files: int | None = None) -> None:
    """Process every file available in ``source`` and merge updated months into the sink."""
    _run(monthly_trend_updates(read_orders_stream(spark, source, schema, max_files)), sink_path, checkpoint, ["month"])


def read_monthly_trend(spark: SparkSession, sink_path: str) -> DataFrame:
    sink = read_current(spark, sink_path, "month string, total_orders long, revenue double")
    return sink.select("month", "total_orders", money("revenue").alias("total_revenue"))


def landed_day_updates(orders: DataFrame) -> DataFrame:
    """Rows, completed rows and completed revenue per one-day window of landing time."""
    completed = is_completed()
    return (orders.groupBy(F.window("loaded_at", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(completed).alias("completed_rows"),
                 F.sum(F.when(completed, order_amount())).alias("revenue"))
            .select(F.col("w.start").alias("window_start"), "rows", "completed_rows", "revenue"))


def run_landed_revenue(spark: SparkSession, source: str, schema: T.StructType, sink_path: str, checkpoint: str,
                       max_files: int | None = None) -> None:
    _run(landed_day_updates(read_orders_stream(spark, source, schema, max_files)), sink_path, checkpoint,
         ["window_start"])


def read_landed_revenue(spark: SparkSession, sink_path: str) -> DataFrame:
    sink = read_current(spark, sink_path, "window_start timestamp, rows long, completed_rows long, revenue double")
    return sink.select("window_start", "rows", "completed_rows", money("revenue").alias("completed_revenue"))


# Closing months by watermark -------------------------------------------------------------------

MONTH_OUTPUT = "month string, kind string, orders long, revenue double"
MONTH_STATE = "orders long, revenue double, closed boolean"


def _month_end_ms(month: str) -> int:
    start = pd.Timestamp(f"{month}-01", tz="UTC")
    return int((start + pd.offsets.MonthBegin(1)).timestamp() * 1000)


def _month_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums per order month of one task's rows, so that a month's state takes in a few sums and not all rows."""
    for pdf in batches:
        yield pdf.groupby("month", dropna=False, as_index=False).agg(
            {"loaded_at": "max", "orders": "sum", "amount": "sum"})


def _close_months(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState,
                  lateness_ms: int) -> Iterator[pd.DataFrame]:
    """Accumulate one order month until the landing-time watermark passes the month's end plus
    the allowed lateness, then emit it once as 'closed'; rows of a month that is already closed
    are emitted as 'late' instead of changing the closed figures. What a batch adds to a month that
    is not closed yet is emitted as 'open'. Rows without an order date stay open."""
    month = key[0] if isinstance(key[0], str) else None

    def out(kind: str, orders: int, revenue: float) -> pd.DataFrame:
        return pd.DataFrame({"month": pd.Series([month], dtype="object"), "kind": [kind], "orders": [orders], "revenue": [revenue]})

    if state.hasTimedOut:
        orders, revenue, _ = state.get
        state.update((orders, revenue, True))
        yield out("closed", orders, revenue)
        return
    orders, revenue, closed = state.get if state.exists else (0, 0.0, False)
    n, total = 0, 0.0
    for pdf in batches:
        n += int(pdf["orders"].sum())
        total += float(pdf["amount"].sum())
    if closed:
        yield out("late", n, total)
        return
    yield out("open", n, total)
    if month is None:
        return
    orders, revenue = orders + n, revenue + total
    deadline = _month_end_ms(month) + lateness_ms
    if deadline <= state.getCurrentWatermarkMs():
        state.update((orders, revenue, True))
        yield out("closed", orders, revenue)
        return
    state.update((orders, revenue, False))
    state.setTimeoutTimestamp(deadline)


def month_close_stream(orders: DataFrame, lateness_days: int = 7, delay: str = "1 day") -> DataFrame:
    """Monthly completed revenue by order month, each month closed once the watermark on landing
    time passes its end plus ``lateness_days``; rows landing after their month closed are kept
    apart as 'late' rows instead of being dropped or silently changing the closed month.

    Rows must arrive in the order they landed, give or take ``delay``: Spark drops those that landed before
    the watermark."""
    rows = orders.where(is_completed()).select(
        month_of("order_date").alias("month"), "loaded_at", F.col("order_id").isNotNull().cast("long").alias("orders"), order_amount().alias("amount"))
    sums = rows.mapInPandas(_month_sums, "month string, loaded_at timestamp, orders long, amount double")
    lateness_ms = lateness_days * 86_400_000
    return (sums.withWatermark("loaded_at", delay).groupBy("month")
            .applyInPandasWithState(lambda k, it, st: _close_months(k, it, st, lateness_ms),
                                    MONTH_OUTPUT, MONTH_STATE, "append", GroupStateTimeout.EventTimeTimeout))


def run_month_close(spark: SparkSession, source: str, schema: T.StructType, sink_path: str, checkpoint: str,
                    max_files: int | None = None, lateness_days: int = 7) -> None:
    """Append closed months, additions to open ones and diverted late rows to a Parquet sink (exactly once via the checkpoint)."""
    stream = month_close_stream(read_orders_stream(spark, source, schema, max_files), lateness_days)
    query = (stream.writeStream.outputMode("append").format("parquet")
             .option("path", sink_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_month_close(spark: SparkSession, sink_path: str) -> DataFrame:
    """One row per order month: totals when it closed and late rows since, or what an open month holds so far.
    Completed rows without an order date are in an open month NULL."""
    def total(column: str, kind: str):
        return F.sum(F.when(F.col("kind") == kind, F.col(column)))

    def still_open(column: str):
        return F.when(F.count_if(F.col("kind") == "closed") == 0, total(column, "open"))

    return spark.read.schema(MONTH_OUTPUT).parquet(sink_path).groupBy("month").agg(
        total("orders", "closed").alias("closed_orders"), money(total("revenue", "closed")).alias("closed_revenue"),
        F.coalesce(total("orders", "late"), F.lit(0)).alias("late_orders"),
        money(F.coalesce(total("revenue", "late"), F.lit(0.0))).alias("late_revenue"),
        still_open("orders").alias("open_orders"), money(still_open("revenue")).alias("open_revenue"))
