"""The regional mart over two streams. All orders and customers are made up for the tests."""

from __future__ import annotations

import random
import tempfile

from table_checks import assert_same_rows
from salesmart.operators import marts
from salesmart.streaming.regions import read_revenue_by_region, run_revenue_by_region

ORDERS = "order_id string, customer_id string, quantity int, unit_price double, status string"


def test_equals_the_batch_mart_after_restarts(spark):
    pick = random.Random(8)
    out = tempfile.mkdtemp(prefix="salesmart-two-streams-")
    orders = [(pick.choice(["O1", None]), pick.choice(["A", "B", "C", "D", None]), pick.choice([1, None]), pick.choice([2.5, 10.0]),
               pick.choice(["completed", "pending"])) for _ in range(80)]
    people = [("A", "North"), ("B", None), ("A", "North"), ("C", "East"), (None, "East")]
    sent = ((orders[:30], []), ([], people[:2]), (orders[30:], people[2:]), ([], []))
    spark.createDataFrame([], ORDERS).write.parquet(f"{out}/orders")
    spark.createDataFrame([], "customer_id string, region string").write.parquet(f"{out}/people")
    for some, customers in sent:
        if some:
            spark.createDataFrame(some, ORDERS).write.mode("append").parquet(f"{out}/orders")
        if customers:
            spark.createDataFrame(customers, "customer_id string, region string").write.mode("append").parquet(f"{out}/people")
        streams = [spark.readStream.schema(spark.read.parquet(f"{out}/{name}").schema).parquet(f"{out}/{name}") for name in ("orders", "people")]
        run_revenue_by_region(*streams, f"{out}/sink", f"{out}/checkpoint")
    whole = marts.revenue_by_region(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(people, "customer_id string, region string"))
    assert_same_rows(read_revenue_by_region(spark, f"{out}/sink").collect(), whole.collect())
