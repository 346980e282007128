"""An order history stored for lookups by customer.

Rows lie in folders by a hash of their customer, sorted by customer inside, with Parquet bloom filters. A
lookup opens one folder and skips the row groups without its customer. A large account is spread over
several files of its folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDERS = 64


def _folder(customer: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(customer), F.lit(folders)).cast("int")


def store_by_customer(orders: DataFrame, path: str, folders: int = FOLDERS) -> None:
    """Write all order rows to a new table at ``path``. Choose ``folders`` so that one holds a few files."""
    (orders.withColumn("folder", _folder(F.col("customer_id"), folders)).hint("rebalance", "folder")
     .sortWithinPartitions("folder", "customer_id").write.mode("errorifexists").partitionBy("folder")
     .option("compression", "snappy").option("parquet.bloom.filter.enabled#customer_id", "true").parquet(path))


def orders_of(spark: SparkSession, path: str, customer_id: str, folders: int = FOLDERS) -> DataFrame:
    """All rows of one customer, by exact id."""
    rows = spark.read.parquet(path)
    return rows.where((F.col("folder") == _folder(F.lit(customer_id), folders)) & (F.col("customer_id") == customer_id)).drop("folder")


# Reference SQL (DuckDB dialect): a search through all orders for the two customers that the job looks up.
ORDER_LOOKUP_BY_CUSTOMER_SQL = "SELECT * FROM purchases WHERE customer_id IN ('C00000000001', 'C00000000002')"
