"""The regional mart kept current while orders and customers both stream in.

The two streams are joined on the customer. Spark keeps completed orders and customers in its state store, so
an order counts as soon as its customer is there, however much later, and the other way round. Nothing is
dropped for lateness, so the state grows with both tables: give the query as many shuffle partitions, fixed at
its first start, as the state needs.

Each batch's new pairs are summed per region and added to the sink table. The sum is committed under the
batch's number, so a batch that is repeated after a stop is not added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import is_completed, money, order_amount, safe_ratio
from salesmart.plans.tables import read_current, replace_by_key

SUMS = "region string, n_orders long, revenue double, n_amounts long"


def order_pairs(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``region, order_id, amount`` for every completed order and customer row of one id."""
    done = orders.where(is_completed()).select("customer_id", "order_id", order_amount().alias("amount"))
    return done.join(customers.select("customer_id", "region"), "customer_id").select("region", "order_id", "amount")


def _add_to(path: str):
    def write(pairs: DataFrame, batch_id: int) -> None:
        new = pairs.groupBy("region").agg(F.count("order_id").alias("n_orders"), F.sum("amount").alias("revenue"),
                                          F.count("amount").alias("n_amounts"))
        known = read_current(pairs.sparkSession, path, SUMS)
        total = known.unionByName(new).groupBy("region").agg(*[F.sum(c).alias(c) for c in ("n_orders", "revenue", "n_amounts")])
        replace_by_key(pairs.sparkSession, path, total, ["region"], f"{batch_id:012d}")
    return write


def run_revenue_by_region(orders: DataFrame, customers: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Process what has arrived in both streams, then stop; the next run goes on from there."""
    query = (order_pairs(orders, customers).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
             .foreachBatch(_add_to(sink_path)).trigger(availableNow=True).start())
    query.awaitTermination()


def read_revenue_by_region(spark: SparkSession, sink_path: str) -> DataFrame:
    return read_current(spark, sink_path, SUMS).select(
        "region", F.col("n_orders").alias("total_orders"), money("revenue").alias("total_revenue"),
        money(safe_ratio("revenue", "n_amounts")).alias("avg_order_value"))
