"""Marts kept current from newly delivered rows, without building them from all orders again.

Each run compares the newest rows of the ids that were delivered with the rows that were current before. It
adds the differences to the table ``order_changes``: a new row with sign 1, and the row that it replaces
with sign -1. Their measures, summed by customer, product and month, are added to the stored sums, and the
marts are those sums joined to the current customers and products. So a re-sent order takes back its old
amount, and a customer who moved takes their revenue along.

Of old orders a run reads only what it needs to find the rows that it replaces; that scan meets the few new
ids where it reads, as long as Spark can send them to all tasks. A run that stopped is run again under its
number: every table notes the last run that it holds, and a finished run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import marts
from salesmart.operators.analysis import latest_rows
from salesmart.plans.refresh import marts_from_base
from salesmart.plans.releases import MartReleases, combined
from salesmart.plans.stored_view import StoredView
from salesmart.sources.catalog import quote_name

KEYS = ["level", "customer_id", "product_id", "month"]
MEASURES = ["n_orders", "revenue", "n_amounts", "units", "n_units"]


def signed_sums(changes: DataFrame) -> DataFrame:
    """The sums of the completed orders that came, less those of the ones that went."""
    came, went = (marts.mart_base(changes.where(F.col("sign") == sign)).select(*KEYS, *MEASURES) for sign in (1, -1))
    return came.unionByName(went.select(*KEYS, *[(-F.col(m)).alias(m) for m in MEASURES]))


def added(sums: DataFrame) -> DataFrame:
    """One row for each key that has orders. A sum without values is NULL, not what rounding left of zero."""
    total = sums.groupBy(*KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES]).where("n_orders > 0")
    return (total.withColumn("revenue", F.when(F.col("n_amounts") > 0, F.col("revenue")))
            .withColumn("units", F.when(F.col("n_units") > 0, F.col("units"))))


class ChangingMarts:
    """The marts of a namespace and the tables that keep them current. ``schema`` is that of the order rows."""

    def __init__(self, spark: SparkSession, namespace: str, root: str, schema):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.log = f"{namespace}.order_changes"
        self.customers, self.products, self.sums = (StoredView(spark, f"{namespace}.{name}", f"{self.root}/{name}")
                                                    for name in ("latest_customers", "latest_products", "order_sums"))
        self.marts = MartReleases(spark, namespace, self.root)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(self.log)} ({columns}, sign INT, run INT) "
                  f"USING parquet PARTITIONED BY (run) LOCATION '{self.root}/order_changes'")

    def _log_changes(self, run: int, orders: DataFrame) -> None:
        if any(r[0] == f"run={run}" for r in self.spark.sql(f"SHOW PARTITIONS {quote_name(self.log)}").collect()):
            return
        new = latest_rows(orders.select(*self.schema.names), "order_id")
        log = self.spark.table(self.log).where(f"sign = 1 AND run < {run}").select(*self.schema.names)
        old = latest_rows(log.join(new.select("order_id"), "order_id", "left_semi"), "order_id")
        # Of an id's old and new row the later one stands; only a row that changes is logged.
        both = old.withColumn("sign", F.lit(-1)).unionByName(new.withColumn("sign", F.lit(1)))
        row = F.struct("loaded_at", *[c for c in self.schema.names if c not in ("order_id", "loaded_at")])
        pairs = both.groupBy("order_id").agg(F.max(F.when(F.col("sign") == -1, row)).alias("old"), F.max(F.when(F.col("sign") == 1, row)).alias("new"))
        changed = pairs.where("old IS NULL OR new > old")
        signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))
        rows = changed.select("order_id", F.inline(signed)).where("row IS NOT NULL").select("order_id", "row.*", "sign")
        rows.select(*self.schema.names, "sign").write.mode("overwrite").parquet(f"{self.root}/order_changes/run={run}")
        self.spark.sql(f"ALTER TABLE {quote_name(self.log)} ADD PARTITION (run = {run})")

    def _bring_up(self, stored: StoredView, run: int, rows: DataFrame, combine) -> None:
        """Replace a stored table by ``combine`` of what it holds and ``rows``, once for each run."""
        if int(stored.notes().get("run", 0)) < run:
            known = stored.read().unionByName(rows) if stored.live() else rows
            stored.replace(combine(known), run=str(run))
            stored.expire(2)

    def run(self, run: int, orders: DataFrame, customers: DataFrame, products: DataFrame) -> bool:
        """Take in the rows delivered for a run, numbered from 1, and publish the marts; False if it is done."""
        if int(self.marts.stored.notes().get("run", 0)) >= run:
            return False
        self._log_changes(run, orders)
        changes = self.spark.table(self.log).where(F.col("run") == run)
        self._bring_up(self.sums, run, signed_sums(changes), added)
        self._bring_up(self.customers, run, customers, lambda rows: latest_rows(rows, "customer_id"))
        self._bring_up(self.products, run, products, lambda rows: latest_rows(rows, "product_id"))
        frames = marts_from_base(self.sums.read(), self.customers.read(), self.products.read())
        self.marts.show(self.marts.stored.write(combined(frames)), run=str(run))
        return True
