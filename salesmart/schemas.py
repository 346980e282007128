"""Fixed schemas of the raw feeds and of the published marts.

The raw schemas are positional: a delivered file's first field fills the first column, and so
on. All columns are nullable because the feeds enforce nothing.
"""

from pyspark.sql import types as T

ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("category", T.StringType()),
])

# Feed name -> schema of its delivered files.
FEEDS = {"orders": ORDERS, "customers": CUSTOMERS, "products": PRODUCTS}

# Key column of each raw table.
KEYS = {"orders": "order_id", "customers": "customer_id", "products": "product_id"}

REVENUE_BY_REGION = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("avg_order_value", T.DoubleType()),
])

REVENUE_BY_PRODUCT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
])

MONTHLY_TREND = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
])
