"""The daily job from delivered files to marts: take in new files, merge re-sent rows, publish the marts.

* The folders of the feeds are declared as the named tables ``orders``, ``customers`` and ``products``.
* Lines of new files go to the table ``landed_lines`` as one partition for each run. Adding the partition to
  the catalog is what takes the files in, so each file counts once, whenever a run stops.
* Each feed is merged into the current row of every id, the one delivered last. ``current_orders`` and its
  siblings show these rows, ``orders_without_id`` and its siblings those that cannot be merged.
* The three marts are built from the current rows and switched together.

A file that is sent again under its name replaces what it said before. Ids in its earlier contents go back
to their newest remaining row, or vanish. Files without a single byte are passed over. Merged tables and marts note the last partition that they hold, so a
run picks up where the one before stopped, and a run without new files changes nothing.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.plans.releases import MartReleases
from salesmart.plans.stored_view import StoredView
from salesmart.session import few_listing_tasks, materialize, path_exists
from salesmart.sources.catalog import declare_sources, ensure_namespace, quote_name
from salesmart.sources.delimited import lines_with_id, numbered_lines, parse_feed_lines

FILE = ["feed", "file_name"]
# So many ids are sent to all tasks that look for them.
FEW_IDS = 1_000_000


def name_below(folder: str) -> Callable[[Column], Column]:
    """The path of a file below ``folder``."""
    place = re.sub(r"^[a-z0-9]+:", "", folder).strip("/")
    return lambda path: F.regexp_replace(path, rf"^([a-z0-9]+:)?/*\Q{place}\E/+", "")


def _last(rows: DataFrame, key: str, others: list[str]) -> DataFrame:
    """Of each id the row delivered last. Rows without an id are all kept, each under its own place."""
    own_place = [F.when(F.col(key).isNull(), F.col(c)).alias(f"own_{c}") for c in ("file_name", "line_no")]
    return rows.groupBy(key, *own_place).agg(F.max(F.struct("file_name", "line_no", *others)).alias("last")).select(key, "last.*")


class DeliveredSales:
    """The raw and merged tables of one namespace, and the marts of another.

    ``folders`` has the folder of each feed. ``file_name`` may tell a file's name from its path; by default it
    is the path below the feed's folder. Of two rows with one id, that from the greater file name in text order
    counts, then that from the later line."""

    def __init__(self, spark: SparkSession, folders: dict[str, str], root: str, namespace: str = "sales",
                 mart_namespace: str = "sales_processed", file_name: Callable[[Column], Column] | None = None):
        self.spark, self.folders, self.root, self.namespace = spark, folders, root.rstrip("/"), namespace
        self.file_name = {feed: file_name or name_below(folder) for feed, folder in folders.items()}
        self.landed = f"{namespace}.landed_lines"
        self.merged = {feed: StoredView(spark, f"{namespace}.merged_{feed}", f"{self.root}/merged_{feed}") for feed in folders}
        ensure_namespace(spark, mart_namespace, f"{self.root}/_catalog/{mart_namespace}")
        self.marts = MartReleases(spark, mart_namespace, f"{self.root}/published")

    def declare(self) -> None:
        """Declare the feeds by name and create the table of landed lines if there is none."""
        present = {feed: folder for feed, folder in self.folders.items() if path_exists(self.spark, folder)}
        declare_sources(self.spark, self.namespace, present, schemas.FEEDS, location=f"{self.root}/_catalog/{self.namespace}")
        # A line number of 0 marks a file as taken in; the row has no line.
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(self.landed)} (feed STRING, file_name STRING, line_no INT, line STRING, "
                       f"sent_at TIMESTAMP, batch STRING) USING parquet PARTITIONED BY (batch) LOCATION '{self.root}/landed_lines'")

    def files(self) -> DataFrame:
        """``feed, file_name, sent_at, batch`` of every file taken in; a replaced file has several rows."""
        return self.spark.table(self.landed).where("line_no = 0").select(*FILE, "sent_at", "batch")

    def _replaced(self) -> DataFrame:
        """Files with the partitions whose lines they no longer have."""
        last = F.max("batch").over(Window.partitionBy(*FILE))
        return self.files().withColumn("last", last).where("batch < last").select(*FILE, "batch", "last")

    def _new_files(self) -> DataFrame:
        found = []
        for feed, folder in self.folders.items():
            if path_exists(self.spark, folder):
                # Only paths and times are asked for, so no file is read.
                with few_listing_tasks(self.spark):
                    listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
                found.append(listed.select(F.lit(feed).alias("feed"), self.file_name[feed](F.col("path")).alias("file_name"),
                                           F.col("modificationTime").alias("sent_at"), "path"))
        known = self.files().groupBy(*FILE).agg(F.max("sent_at").alias("known"))
        listed = reduce(DataFrame.unionByName, found)
        return listed.join(known, FILE, "left").where("known IS NULL OR sent_at > known").drop("known")

    def take_in(self) -> str | None:
        """Land the lines of new and re-sent files; returns the new partition, or None without such files.
        The driver holds the paths of these files, as any read of them needs."""
        new = materialize(self._new_files())
        paths: dict[str, list[str]] = {}
        for row in new.select("feed", "path").collect():
            paths.setdefault(row["feed"], []).append(row["path"])
        if not paths:
            return None
        parts = [new.select(*FILE, F.lit(0).alias("line_no"), F.lit(None).cast("string").alias("line"), "sent_at")]
        for feed, own in paths.items():
            # The reader's metadata has paths as URLs.
            path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
            with few_listing_tasks(self.spark):
                text = self.spark.read.option("lineSep", "\n").text(own)
            lines = materialize(text.select(
                self.file_name[feed](path).alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))
            parts.append(numbered_lines(lines).select(F.lit(feed).alias("feed"), "file_name", "line_no", "line",
                                                      F.lit(None).cast("timestamp").alias("sent_at")))
        batch = f"{time.time_ns():020d}"
        reduce(DataFrame.unionByName, parts).write.mode("errorifexists").parquet(f"{self.root}/landed_lines/batch={batch}")
        self.spark.sql(f"ALTER TABLE {quote_name(self.landed)} ADD PARTITION (batch = '{batch}')")
        return batch

    def merge(self, feed: str, latest: str) -> None:
        """Bring the current rows of a feed up to the partition ``latest``."""
        stored, key = self.merged[feed], schemas.KEYS[feed]
        done = stored.notes().get("batch", "")
        if done >= latest:
            return
        replaced = self._replaced()
        # Lists of files are sent to all tasks, so that lines are told apart where they are read.
        valid = self.spark.table(self.landed).join(F.broadcast(replaced), [*FILE, "batch"], "left_anti")
        lines = lines_with_id(valid, feed)
        new = lines.where(F.col("batch") > done)
        current = None
        if stored.live():
            current = stored.read()
            again = replaced.where((F.col("feed") == feed) & (F.col("last") > done)).select("file_name").distinct()
            if not again.isEmpty():
                # Earlier rows matter only to an id whose current row is taken back and not sent again by its file.
                gone = current.where(F.col(key).isNotNull()).join(F.broadcast(again), "file_name", "left_semi").select(key, "file_name")
                ids = materialize(gone.join(new.select(key, "file_name"), [key, "file_name"], "left_anti").select(key))
                ids = F.broadcast(ids) if ids.count() <= FEW_IDS else ids
                new = new.unionByName(lines.where(F.col("batch") <= done).join(ids, key, "left_semi"))
                current = current.join(F.broadcast(again), "file_name", "left_anti")
        # Only the last line of an id is parsed.
        last = _last(new, key, ["feed", "line"]).select("feed", "file_name", "line_no", "line")
        rows = parse_feed_lines(last, feed)
        if current is not None:
            rows = _last(current.unionByName(rows), key, [c for c in rows.columns if c not in ("file_name", "line_no", key)])
        stored.replace(rows, batch=latest)
        stored.expire(2)
        for name, which in ((f"current_{feed}", "IS NOT NULL"), (f"{feed}_without_id", "IS NULL")):
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {quote_name(f'{self.namespace}.{name}')} AS "
                           f"SELECT * FROM {quote_name(stored.name)} WHERE {key} {which}")

    def current(self, feed: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.current_{feed}")

    def run(self) -> bool:
        """Bring everything up to date with the delivered files; returns whether the marts changed."""
        self.declare()
        self.take_in()
        latest = self.files().agg(F.max("batch")).first()[0]
        if latest is None or self.marts.stored.notes().get("batch") == latest:
            return False
        for feed in self.folders:
            self.merge(feed, latest)
        self.marts.publish(*(self.current(feed) for feed in ("orders", "customers", "products")), batch=latest)
        return True
