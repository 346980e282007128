"""Web archives: pages written as WARC records, and archives read back at verified record boundaries.

Writing: one record per page. Of pages with equal payloads the one with the smallest id is stored as a
response and the others as revisits that refer to it; rows that repeat that id are responses too.

Reading: tasks cut a file wherever the record magic stands, also inside payloads. Each piece names a
candidate offset, and its header the offset of the record that should follow. Starting from the first
byte, pointer jumping doubles the distance covered in every round and keeps only the candidates that
the chain of records reaches; magic inside a payload is not reached and stays part of the payload.
Only small rows of offsets are shuffled. Files in which a payload holds the magic are read once more
to put those payloads together.

A null or empty page has an empty payload. Null ids and urls are left empty and read back as null; a
null id counts as the largest. The last record of a file that breaks off has the payload that is there.
A record with a wrong length ends the chain of its file; :func:`unread` lists what lies behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import stored, text_of
from salesmart.session import new_run_dir

MAGIC = "WARC/1.0\r\n"
GAP = "\r\n\r\n"


def base32_sha1(text: Column) -> Column:
    """Base32 of the SHA-1: every 5 hexadecimal digits are 4 characters."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(text), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0) -> None:
    """Write the pages below ``path``; payloads under ``least_bytes`` are always stored."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), text_of(html_col).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload")))
    repeated = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n")
    rows = rows.join(stored(repeated, "repeated"), "digest", "left")
    revisit = F.coalesce(~F.col("id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    name = lambda col: F.concat(F.lit("<urn:page:"), F.coalesce(col.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit(GAP))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    refers = F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
                      name(F.col("first")), F.lit("\r\n"))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("id")),
        F.lit("\r\nWARC-Date: "), F.date_format(
            F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(text_of("url"), r"[\r\n]", ""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"), F.when(revisit, refers).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit(GAP), block)
    rows.select(record.alias("value")).write.option("lineSep", GAP).text(path)


def _pieces(spark: SparkSession, path: str, *columns: Column) -> DataFrame:
    """``file, at`` and the columns for every piece between two magics; ``at`` is the offset of the magic before it."""
    raw = spark.read.option("lineSep", MAGIC).text(path)
    rows = raw.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), (F.octet_length("value") + len(MAGIC)).alias("width"), *columns)
    widths = rows.groupBy("file", "split").agg(F.sum("width").alias("width"))
    before = F.sum("width").over(Window.partitionBy("file").orderBy("split")) - F.col("width")
    within = F.sum("width").over(Window.partitionBy("file", "split").orderBy("place")) - F.col("width")
    rows = rows.withColumn("within", within).join(
        widths.select("file", "split", before.alias("before")), ["file", "split"])
    return rows.withColumn("at", F.col("before") + F.col("within") - len(MAGIC)).where("at >= 0").drop(
        "before", "within", "split", "place")


def _field(head: Column, name: str) -> Column:
    return F.regexp_extract(head, rf"(?i)(?:^|\n){name}: *([^\r\n]*)", 1)


def reached(links: DataFrame) -> DataFrame:
    """Of ``file, at, next``, the ``file, at`` that a chain from offset 0 reaches."""
    now = stored(links.select("file", "at", F.col("next").alias("jump"), (F.col("at") == 0).alias("seen")), "jumps")
    while True:
        ahead = now.select("file", F.col("at").alias("jump"), F.col("jump").alias("far"))
        moved = now.join(ahead, ["file", "jump"])
        # A reached record marks where it jumps to; every jump then becomes twice as long.
        marks = moved.where("seen").select("file", F.col("jump").alias("at"), F.lit(None).cast("long").alias("jump"), "seen")
        if marks.isEmpty():
            return now.where("seen").select("file", "at")
        longer = now.select("file", "at", F.lit(None).cast("long").alias("jump"), "seen").unionByName(
            moved.select("file", "at", F.col("far").alias("jump"), "seen"))
        now = stored(longer.unionByName(marks).groupBy("file", "at").agg(
            F.max("jump").alias("jump"), F.max("seen").alias("seen")), "jumps")


def _candidates(spark: SparkSession, path: str, *columns: Column) -> tuple[DataFrame, DataFrame]:
    """All pieces with their ``head`` and the offset ``next`` behind the record it describes, and those of true records."""
    head = F.substring_index("value", GAP, 1)
    found = stored(_pieces(spark, path, head.alias("head"), *columns), "pieces")
    length = _field(F.col("head"), "Content-Length").try_cast("long")
    found = found.withColumn("next", F.col("at") + len(MAGIC) + F.octet_length("head") + 2 * len(GAP) + length)
    return found, found.join(stored(reached(found.where("next is not null").select("file", "at", "next")), "records"), ["file", "at"])


def unread(spark: SparkSession, path: str) -> DataFrame:
    """``file, at, bytes``: files whose chain of records doesn't end where the file ends, and where it stops.

    ``bytes`` are left behind that offset; they are negative if the last record lacks so many."""
    found, true = _candidates(spark, path)
    sizes = found.groupBy("file").agg(F.max(F.col("at") + F.col("width")).alias("size"))
    ends = true.groupBy("file").agg(F.max("next").alias("next"))
    at = F.coalesce("next", F.lit(0))
    return sizes.join(ends, "file", "left").select("file", at.alias("at"), (F.col("size") - at).alias("bytes")).where("bytes != 0")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, url, payload_bytes, payload_digest, record_type, refers_to`` of every record in the files of ``path``."""
    found, true = _candidates(spark, path, *_payload(F.col("value"), F.substring_index("value", GAP, 1)))
    within = F.col("next") <= F.col("at") + F.col("width")
    records = true.where(within).select("head", "payload_bytes", "digest")
    split = stored(true.where(~within).select("file", "at", "next", "head"), "split_records")
    if not split.isEmpty():
        records = records.unionByName(_joined(spark, path, found.select("file", "at"), split))
    number = lambda name: F.regexp_extract(_field(F.col("head"), name), r"<urn:page:(-?\d+)>", 1)
    known = lambda col: F.when(col != "", col)
    kind = _field(F.col("head"), "WARC-Type")
    return records.select(
        known(number("WARC-Record-ID")).cast("long").alias("page_id"), known(_field(F.col("head"), "WARC-Target-URI")).alias("url"),
        "payload_bytes",
        F.when(kind == "revisit", F.regexp_replace(_field(F.col("head"), "WARC-Payload-Digest"), "^sha1:", "")).otherwise(
            F.col("digest")).alias("payload_digest"),
        kind.alias("record_type"), known(number("WARC-Refers-To")).cast("long").alias("refers_to"))


def _payload(value: Column, head: Column) -> list[Column]:
    """Size and digest of the payload after the HTTP header; a revisit has only the size its header names."""
    block = value.substr(F.length(head) + len(GAP) + 1, F.length(value))
    http = F.substring_index(block, GAP, 1)
    payload = block.substr(F.length(http) + len(GAP) + 1, F.length(block) - F.length(http) - 2 * len(GAP))
    stated = _field(http, "Content-Length").try_cast("long")
    size = F.when(_field(head, "WARC-Type") == "revisit", stated).otherwise(F.octet_length(payload).cast("long"))
    return [size.alias("payload_bytes"), base32_sha1(payload).alias("digest")]


def _joined(spark: SparkSession, path: str, offsets: DataFrame, split: DataFrame) -> DataFrame:
    """Payloads that hold the magic, put together from their pieces."""
    starts = split.select("file", "at", F.col("at").alias("start"), "next")
    order = Window.partitionBy("file").orderBy("at")
    last = lambda c: F.last(c, ignorenulls=True).over(order)
    # Only offsets are sorted by file; the texts then go straight to their records.
    owned = offsets.join(split.select("file").distinct(), "file", "left_semi").join(starts, ["file", "at"], "left").select(
        "file", "at", last("start").alias("start"), last("next").alias("next")).where("at < next").drop("next")
    texts = _pieces(spark, path, F.col("value")).join(stored(owned, "owned"), ["file", "at"]).groupBy("file", "start").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]), MAGIC).alias("value"))
    return texts.withColumn("head", F.substring_index("value", GAP, 1)).select("head", *_payload(F.col("value"), F.col("head")))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages of a folder as archives in the work folder, and list the records read back."""
    path = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path).drop("url")
