"""Delimited sources: the delivered CSV feeds read into typed tables.

Two entry points share one set of parsing rules (:mod:`salesmart.functions.text`):

* :func:`parse_feed_lines` types lines that are already rows of a table (``feed, file_name,
  line_no, line``), keeping the file name and line number of every row;
* :func:`read_delimited` reads a folder of delivered files with Spark's CSV reader, which splits
  large files across tasks, skips the header line of each file and types fields by the same
  conventions (positional schema, ``\\N`` and empty fields NULL, bad values NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas
from salesmart.functions import text


def parse_feed_lines(lines: DataFrame, feed: str, schema: T.StructType | None = None,
                     quoted: bool = False) -> DataFrame:
    """Typed rows of one feed from its delivered lines.

    Line 1 of every file is the header and is skipped whatever it says; a trailing carriage
    return is dropped and empty lines are skipped. Each remaining line is one row, malformed
    fields becoming NULL. Output: ``file_name, line_no`` and the schema's columns.
    """
    schema = schema or schemas.FEEDS[feed]
    body = (lines.where((F.col("feed") == feed) & (F.col("line_no") > 1))
            .select("file_name", "line_no", text.strip_line_end("line").alias("line"))
            .where(F.col("line") != ""))
    split = text.split_quoted if quoted else text.split_plain
    fields = body.select("file_name", "line_no", split(F.col("line")).alias("fields"))
    return fields.select("file_name", "line_no", *text.typed_columns(F.col("fields"), schema))


def lines_with_id(lines: DataFrame, feed: str) -> DataFrame:
    """The data lines of a feed, still as text, with the id that :func:`parse_feed_lines` reads from each."""
    key = schemas.KEYS[feed]
    place = schemas.FEEDS[feed].names.index(key) + 1
    fields = F.split(text.strip_line_end("line"), ",", place + 1)
    return lines.where((F.col("feed") == feed) & (F.col("line_no") > 1)).withColumn(key, text.field(fields, place))


def checked_lines(lines: DataFrame, feed: str, schema: T.StructType | None = None) -> DataFrame:
    """Every data line of a feed as delivered, with the sorted ``reasons`` why it doesn't fit the columns.

    A line may have ``missing_fields`` or ``extra_fields``, and ``bad_<column>`` for a field that is neither
    empty nor ``\\N`` and yet is read as NULL. Sound lines have no reason. Headers and empty lines are left out."""
    schema = schema or schemas.FEEDS[feed]
    body = text.strip_line_end("line")
    fields = text.split_plain(body)
    reason = lambda found, name: F.when(found, F.lit(name))
    bad = [reason(text.field(fields, i).isNotNull() & text.typed(text.field(fields, i), f.dataType).isNull(), f"bad_{f.name}")
           for i, f in enumerate(schema.fields, 1) if not isinstance(f.dataType, T.StringType)]
    count = [reason(F.size(fields) < len(schema), "missing_fields"), reason(F.size(fields) > len(schema), "extra_fields")]
    rows = lines.where((F.col("feed") == feed) & (F.col("line_no") > 1) & (body != ""))
    return rows.select("feed", "file_name", "line_no", "line", F.sort_array(F.array_compact(F.array(*count, *bad))).alias("reasons"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` of text files, counting every line from 1.

    ``lines`` has ``file_name, block, at, line``: the start of the file's part that a task read, and a number
    that grows by one from line to line of a part, kept in a stored table. Only the line counts of the parts
    are brought together and sent to all tasks, so lines stay where they were read, however large a file is."""
    parts = lines.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block")) - F.col("lines")
    offsets = parts.select("file_name", "block", (earlier - F.col("first") + 1).alias("offset"))
    numbered = lines.join(F.broadcast(offsets), ["file_name", "block"])
    return numbered.select("file_name", (F.col("at") + F.col("offset")).cast("int").alias("line_no"), "line")


def text_schema(schema: T.StructType) -> T.StructType:
    """The schema's columns, all as text."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def typed_fields(df: DataFrame, schema: T.StructType) -> list:
    """Type the text columns of ``df`` (named as in ``schema``) by the feed conventions."""
    return [text.typed(text.null_field(F.col(f.name)), f.dataType).alias(f.name) for f in schema.fields]


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, quoted: bool = False,
                   with_file_name: bool = False) -> DataFrame:
    """Read a folder of delivered delimited files as a typed table.

    Spark's CSV reader splits the files (large files across tasks), skips the header line of
    each file without matching it, ignores empty lines, treats quotes as ordinary characters
    unless ``quoted`` is set, fills missing fields with NULL and ignores extra ones. Fields are
    read as text and typed by the same rules as :func:`parse_feed_lines`, so a bad value becomes
    NULL without dropping its row."""
    raw = spark.read.schema(text_schema(schema)).options(**reader_options(quoted)).csv(path)
    cols = typed_fields(raw, schema)
    if with_file_name:
        cols.append(F.col("_metadata.file_path").alias("file_name"))
    return raw.select(*cols)


def read_orders(spark: SparkSession, path: str, quoted: bool = False) -> DataFrame:
    """The delivered orders files as the seven-column order table."""
    return read_delimited(spark, path, schemas.ORDERS, quoted)


def read_customers(spark: SparkSession, path: str, quoted: bool = False) -> DataFrame:
    """The delivered customers files as the five-column customer table."""
    return read_delimited(spark, path, schemas.CUSTOMERS, quoted)


def read_products(spark: SparkSession, path: str, quoted: bool = False) -> DataFrame:
    """The delivered products files as the four-column product table."""
    return read_delimited(spark, path, schemas.PRODUCTS, quoted)


def reader_options(quoted: bool = False) -> dict[str, str]:
    """Options that declare a folder of delivered files as a CSV table in the catalog."""
    opts = {"header": "true", "sep": ",", "mode": "PERMISSIVE", "nullValue": text.NULL_TOKEN,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "recursiveFileLookup": "true"}
    opts.update({"quote": '"', "escape": '"'} if quoted else {"quote": ""})
    return opts


# Reference SQL (DuckDB dialect) stating what each scan of delivered lines returns.
def _scan_sql(feed: str, schema: T.StructType) -> str:
    cols = []
    for i, f in enumerate(schema.fields, 1):
        v = f"x[{i}]"
        if isinstance(f.dataType, T.IntegerType):
            e = f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END"
        elif isinstance(f.dataType, T.DoubleType):
            e = (f"CASE WHEN trim({v}) = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(trim({v}), "
                 f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({v}) AS DOUBLE) END")
        elif isinstance(f.dataType, T.DateType):
            e = (f"CASE WHEN regexp_full_match(trim({v}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
                 f"THEN CAST(try_strptime(trim({v}), '%Y-%m-%d') AS DATE) END")
        else:
            e = v
        cols.append(f"{e} AS {f.name}")
    return f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line
           FROM landing_lines WHERE feed = '{feed}' AND line_no > 1),
s AS (SELECT file_name, line_no,
             list_transform(string_split(line, ','), lambda v: CASE WHEN v = '' OR v = '\\N' THEN NULL ELSE v END) AS x
      FROM l WHERE line <> '')
SELECT file_name, line_no, {", ".join(cols)} FROM s
"""


SCAN_ORDERS_CSV_SQL = _scan_sql("orders", schemas.ORDERS)
SCAN_CUSTOMERS_CSV_SQL = _scan_sql("customers", schemas.CUSTOMERS)
SCAN_PRODUCTS_CSV_SQL = _scan_sql("products", schemas.PRODUCTS)
