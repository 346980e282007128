"""salesmart: a Spark-native sales analytics library.

Reads an order fact and its customer and product dimensions (as Parquet tables or as delivered
CSV files), builds revenue marts and analyses from completed orders with Spark's DataFrame and
SQL operators, publishes them as catalog tables that can be rebuilt safely, and keeps them
current in batch or streaming runs.
"""

__version__ = "0.1.0"
