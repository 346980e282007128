"""Stored data that readers see under one name and that changes in one step.

Every version is written to a folder of its own, as Snappy-compressed Parquet. The name is a view over the
live version, so replacing, restoring and trimming are each one change of the catalog: a reader sees the old
rows or the new ones, and a write that fails changes nothing. The view's properties remember which versions
were published and in which order they were live.

Let one job at a time change a name. Files are deleted only if this object wrote them; versions that earlier
sessions left are no longer named after :meth:`StoredView.expire`, which returns them for the owner of the
storage to remove.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import new_run_id, remove_folder
from salesmart.sources.catalog import quote_name


class StoredView:
    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark, self.name, self.root = spark, name, root.rstrip("/")
        self._made: list[str] = []

    def notes(self) -> dict[str, str]:
        """What :meth:`show` noted with the live version."""
        if not self.spark.catalog.tableExists(self.name):
            return {}
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {quote_name(self.name)}").collect()}

    def published(self) -> list[str]:
        """Versions that were live at some time and still exist, oldest first."""
        return [v for v in self.notes().get("published", "").split(",") if v]

    def seen(self) -> list[str]:
        """The live version last, before it the ones that :meth:`restore` goes back to."""
        return [v for v in self.notes().get("seen", "").split(",") if v]

    def live(self) -> str | None:
        return next(reversed(self.seen()), None)

    def read(self, version: str | None = None) -> DataFrame:
        """The live rows, or those of one version."""
        return self.spark.read.parquet(f"{self.root}/{version}") if version else self.spark.table(self.name)

    def write(self, rows: DataFrame) -> str:
        """Store a new version that nobody sees yet."""
        version = f"{time.time_ns():020d}-{new_run_id()}"
        self._made.append(version)
        rows.write.mode("errorifexists").option("compression", "snappy").parquet(f"{self.root}/{version}")
        return version

    def _point(self, seen: list[str], published: list[str], notes: dict[str, str]) -> None:
        properties = notes | {"seen": ",".join(seen), "published": ",".join(published)}
        listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {quote_name(self.name)} TBLPROPERTIES ({listed}) "
                       f"AS SELECT * FROM parquet.`{self.root}/{seen[-1]}`")

    def show(self, version: str, **notes: str) -> None:
        """Make a stored version the live one."""
        self._point([*self.seen(), version], [*self.published(), version], notes)

    def replace(self, rows: DataFrame, **notes: str) -> str:
        version = self.write(rows)
        self.show(version, **notes)
        return version

    def restore(self, **notes: str) -> str:
        """Give readers back what they saw before the live version was published."""
        seen = self.seen()[:-1]
        if not seen:
            raise ValueError(f"{self.name} has no earlier version")
        self._point(seen, self.published(), notes)
        return seen[-1]

    def expire(self, keep: int) -> tuple[list[str], list[str]]:
        """Forget all versions but the newest ``keep`` and the live one, and delete them together with what
        failed or refused writes left. Returns the deleted versions, and those left to the storage's owner."""
        notes, published, seen = self.notes(), self.published(), self.seen()
        kept = {*published[max(0, len(published) - keep):], *seen[-1:]}
        gone = [v for v in published if v not in kept]
        if gone:
            self._point([v for v in seen if v in kept], [v for v in published if v in kept], notes)
        deleted = [v for v in self._made if v not in kept]
        for version in deleted:
            remove_folder(self.spark, f"{self.root}/{version}")
            self._made.remove(version)
        return deleted, [v for v in gone if v not in deleted]
