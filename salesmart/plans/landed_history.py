"""An order history that grows by small files and is tidied up now and then.

Rows lie in one partition per landing month of a catalog table. Each delivery adds its files to the months it
touches. A merge writes a month's rows to a folder of their own, in files of a readable size, and then points
the partition there: readers see the small files or the large ones, never both. Until then nothing that they
read has changed, so a merge that fails leaves the table as it was.

Let one job at a time change a history. Files that a merge replaced stay until :meth:`LandedHistory.clean`, so
that running queries can finish. It deletes what this object wrote itself and returns the other folders, left
by earlier sessions, for the owner of the storage to remove.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import new_run_id, remove_folder
from salesmart.sources.catalog import quote_name

FILE_BYTES = 128 * 1024 * 1024


class LandedHistory:
    def __init__(self, spark: SparkSession, name: str, root: str, landed: str = "loaded_at"):
        self.spark, self.name, self.root, self.landed = spark, name, root.rstrip("/"), landed
        self._made: dict[str, str] = {}  # folders that this object wrote, with their months
        self._left: list[str] = []

    def _months(self) -> set[str]:
        return {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {quote_name(self.name)}").collect()}

    def _folder(self, month: str) -> str:
        """The folder that a month is read from."""
        facts = self.spark.sql(f"DESCRIBE EXTENDED {quote_name(self.name)} PARTITION (month = '{month}')").collect()
        return next(r["data_type"] for r in facts if r["col_name"] == "Location")

    def add(self, rows: DataFrame) -> None:
        """Add delivered rows. Each task writes one file for each month it holds; rows without a landing time
        lie in the month 'undated'."""
        rows = rows.withColumn("month", F.coalesce(F.date_format(self.landed, "yyyy-MM"), F.lit("undated")))
        if not self.spark.catalog.tableExists(self.name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
            self.spark.sql(f"CREATE TABLE {quote_name(self.name)} ({columns}) USING parquet PARTITIONED BY (month) "
                           f"LOCATION '{self.root}/delivered-{new_run_id()}'")
        before = self._months()
        rows.write.insertInto(self.name)
        self._made |= {self._folder(month): month for month in self._months() - before}

    def files(self) -> DataFrame:
        """Rows, files and bytes of each month, from the files' footers."""
        each = (self.spark.table(self.name).groupBy("month", F.col("_metadata.file_path").alias("file"))
                .agg(F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes")))
        return each.groupBy("month").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))

    def merge(self, file_bytes: int = FILE_BYTES) -> list[str]:
        """Put the rows of each month with new small files into files of about ``file_bytes``, at least one.
        Returns the months that changed; without new files there are none."""
        noted = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {quote_name(self.name)}").collect()}
        small = [(r["month"], r["rows"], -(-r["bytes"] // file_bytes)) for r in self.files().orderBy("month").collect()
                 if r["files"] > -(-r["bytes"] // file_bytes) and noted.get(f"merged.{r['month']}") != str(r["files"])]
        if not small:
            return []
        months, counts, files = zip(*small)
        ends = list(accumulate(files))
        first = self.spark.createDataFrame([(m, end - n, n) for m, end, n in zip(months, ends, files)], "month string, first int, files int")
        rows = self.spark.table(self.name).where(F.col("month").isin(*months))
        # One task for each new file. The hash of a whole row keeps files even and is the same if a task runs again.
        task = F.col("first") + F.pmod(F.xxhash64(*rows.columns), F.col("files")).cast("int")
        folder = f"{self.root}/merged-{new_run_id()}"
        new = {month: f"{folder}/month={month}" for month in months}
        self._made |= {path: month for month, path in new.items()}
        (rows.join(F.broadcast(first), "month").repartitionById(ends[-1], task).select(*rows.columns)
         .write.partitionBy("month").option("compression", "snappy").parquet(folder))
        written = self.spark.read.schema(rows.schema).parquet(folder).groupBy("month").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("_metadata.file_path").alias("files")).collect()
        if {r["month"]: r["rows"] for r in written} != dict(zip(months, counts)):
            raise RuntimeError(f"{self.name} changed during the merge")
        for month, path in new.items():
            old = self._folder(month)
            self.spark.sql(f"ALTER TABLE {quote_name(self.name)} PARTITION (month = '{month}') SET LOCATION '{path}'")
            if old not in self._made:
                self._left.append(old)
        done = ", ".join(f"'merged.{r['month']}' = '{r['files']}'" for r in written)
        self.spark.sql(f"ALTER TABLE {quote_name(self.name)} SET TBLPROPERTIES ({done})")
        return list(months)

    def clean(self) -> list[str]:
        """Delete the files that merges replaced and those of failed merges. Call it when no query that began
        before the merge is running. Returns replaced folders of earlier sessions, which stay."""
        for path, month in list(self._made.items()):
            if self._folder(month) != path:
                remove_folder(self.spark, path)
                del self._made[path]
        left, self._left = self._left, []
        return left
