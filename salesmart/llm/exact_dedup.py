"""Exact deduplication of texts by Grace hashing.

Texts are equal when they are identical after each run of white space became one space. Every task
first folds the copies it meets itself, so a text that a third of all rows share leaves each task
once. The remaining records are dealt into buckets by hash and written out; a task then reads one
bucket through an open-addressing table that compares complete contents. What does not fit the table
is written out again and dealt by another hash, until every bucket fits.

Null texts count as empty, and empty texts are equal to each other. Of equal texts the row with the
smallest id stays; null ids come last, and among rows with the same id any one stays. An empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import SPACE, first_row, identified, stored, text_of

#: Bytes of content that one table holds before it spills.
TABLE_BYTES = 64 << 20
#: Rows that leave a task together.
SLICE_ROWS = 1000


class ContentTable:
    """Open addressing with linear probing; entries match only if their whole contents do."""

    def __init__(self, slots: int = 1 << 12):
        self.slots = [-1] * slots
        self.entries: list[tuple[int, bytes, int]] = []
        self.size = 0

    def _slot(self, code: int, content: bytes) -> int:
        mask = len(self.slots) - 1
        at = code & mask
        while (i := self.slots[at]) >= 0:
            known, text, _ = self.entries[i]
            if known == code and text == content:
                return at
            at = (at + 1) & mask
        return at

    def owner(self, code: int, content: bytes) -> int | None:
        """The row key stored with this content, or None."""
        i = self.slots[self._slot(code, content)]
        return None if i < 0 else self.entries[i][2]

    def add(self, code: int, content: bytes, row: int) -> None:
        if 2 * len(self.entries) >= len(self.slots):
            self.slots = [-1] * (4 * len(self.slots))
            for i, (known, text, _) in enumerate(self.entries):
                self.slots[self._slot(known, text)] = i
        self.slots[self._slot(code, content)] = len(self.entries)
        self.entries.append((code, content, row))
        self.size += len(content) + 200


def _folder(table_bytes: int, spill: bool):
    """A task's pass over (row_id, code, content): each row gets its owner, the first row of the same content.

    With ``spill`` a full table stays as it is and rows of other contents leave with their content and
    no owner. Without it a full table is emptied, and each new owner carries its content onwards."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable()
        for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS)):
            owners, onwards = [], []
            contents = batch.column("content")
            for row, code, text in zip(batch.column("row_id").to_pylist(), batch.column("code").to_pylist(), contents):
                content = text.as_buffer().to_pybytes()
                owner = table.owner(code, content)
                full = owner is None and table.size > table_bytes
                if full and not spill:
                    table = ContentTable()
                if owner is None and not (full and spill):
                    table.add(code, content, row)
                    owner = row
                onwards.append(content if (owner is None if spill else owner == row) else None)
                owners.append(owner)
            names = [n for n in batch.schema.names if n != "content"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(onwards, pa.string()), pa.array(owners, pa.int64())],
                                             [*names, "content", "owner"])

    return fold


def _owners(rows: DataFrame, table_bytes: int) -> tuple[DataFrame, DataFrame]:
    """From ``row_id, id, sha, content``: ``row_id, id, sha, owner`` within tasks, and ``owner, root`` across them."""
    spark = rows.sparkSession
    coded = rows.withColumn("code", F.xxhash64("content"))
    schema = "row_id long, id {}, sha string, code long, content string, owner long"
    schema = schema.format(rows.schema["id"].dataType.simpleString())
    local = stored(coded.select("row_id", "id", "sha", "code", "content").mapInArrow(
        _folder(table_bytes // 4, False), schema), "copies")
    pending, links, level = local.where("content is not null").select("row_id", "code", "content"), None, 0
    while True:
        size = pending.agg(F.sum(F.octet_length("content") + 200)).first()[0] or 0
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(2 * size / table_bytes))
        dealt = pending.repartition(buckets, F.xxhash64("code", F.lit(level)))
        out = stored(dealt.mapInArrow(
            _folder(table_bytes, True), "row_id long, code long, content string, owner long"), "buckets")
        found = out.where("owner is not null").select(F.col("row_id").alias("owner"), F.col("owner").alias("root"))
        links = found if links is None else links.unionByName(found)
        pending, level = out.where("owner is null").select("row_id", "code", "content"), level + 1
        if pending.isEmpty():
            return local.drop("content", "code"), links


def _resolved(rows: DataFrame, table_bytes: int) -> DataFrame:
    """``row_id, id, sha, keep (struct id, row_id), n`` for each of the rows."""
    local, links = _owners(rows, table_bytes)
    parts = local.groupBy("owner").agg(F.min(first_row("id")).alias("first"), F.count("*").alias("n"))
    parts = stored(parts.join(links, "owner"), "parts")
    groups = parts.groupBy("root").agg(F.min("first").alias("keep"), F.sum("n").alias("n"))
    return local.join(parts.select("owner", "root").join(groups, "root"), "owner")


def normalised(text: str | Column) -> Column:
    return F.regexp_replace(text_of(text), f"[{SPACE}]+", " ")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: its id, ``keep_id`` (the row that stays), ``group_size``, ``kept`` and ``text_sha256``."""
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("id"),
                       normalised(text_col).alias("content"))
    found = _resolved(rows.withColumn("sha", F.sha2("content", 256)), table_bytes)
    return found.select(F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), F.col("n").alias("group_size"),
                        (F.col("keep.row_id") == F.col("row_id")).alias("kept"), F.col("sha").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The documents with all their columns, one for each distinct text."""
    rows = identified(docs, "documents")
    found = _resolved(rows.select("row_id", F.col("row")[id_col].alias("id"), F.lit("").alias("sha"),
                                  normalised(F.col("row")[text_col]).alias("content")), table_bytes)
    kept = found.where("keep.row_id = row_id").select("row_id")
    return rows.join(kept, "row_id", "left_semi").select("row.*")


def exact_copies(spark, folder: str) -> DataFrame:
    """Copies among all documents of a folder."""
    return find_copies(spark.read.parquet(f"{folder}/documents.parquet"))
