"""Document fingerprints by context-triggered piecewise hashing.

A hash over the last few bytes decides where pieces end, so an edit moves only the boundaries near it.
Every piece becomes one character of the signature. The block size is the smallest that leaves at most
64 characters, and the signature at twice that size is kept too: texts whose sizes differ by a factor
of two still compare. Long repetitions have boundaries everywhere or nowhere; there, boundaries that follow too
closely are passed over, and pieces that grow too long end at the best boundary of a smaller block size, so
that such texts fill their signature too. Likeness is one minus the edit distance of two signatures at a common block size
over the longer length, and zero when they share no run of characters.

Null counts as empty. Empty texts have equal fingerprints, as all equal texts have. Null ids come
last; rows with equal ids are ordered by their text. In a table of one row, that row follows itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import text_of

LEAST_BLOCK = 3
LONGEST = 64
WINDOW = 7
#: No piece but the last is shorter, and none is longer, than so many blocks.
SHORT_PIECE, LONG_PIECE = 0.5, 2
COMMON_RUN = 7
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Documents in one ordered range.
RANGE_ROWS = 200_000


def _boundaries(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ends of pieces at the least block size, and by how many doublings each remains an end."""
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    rolling = np.zeros(len(raw), np.uint32)
    for back in range(WINDOW):
        rolling *= np.uint32(0x01000193)
        rolling[WINDOW - 1 - back:] += raw[:len(raw) - WINDOW + 1 + back] if back < WINDOW - 1 else raw
    mixed = ((rolling ^ rolling >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(4)) + np.uint32(1)
    ends = np.flatnonzero(mixed % np.uint32(LEAST_BLOCK) == 0)
    left = mixed[ends] // np.uint32(LEAST_BLOCK)
    return ends, np.bitwise_count((left & -left.astype(np.int64)).astype(np.uint32) - np.uint32(1)).astype(np.int64)


def fingerprint(text: str | None) -> str:
    """``block size:signature:signature at twice the block size``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if len(data) < WINDOW:
        return f"{LEAST_BLOCK}:" + ":".join([LETTERS[crc32(data) & 63] if data else ""] * 2)
    ends, doublings = _boundaries(data)
    size = 0
    while len(data) > LONGEST * LONG_PIECE * (LEAST_BLOCK << size) or len(_cuts(ends, doublings, size, len(data))) > LONGEST + 1:
        size += 1

    def signature(k: int) -> str:
        cuts, out, last, again = _cuts(ends, doublings, k, len(data)), [], None, 0
        for a, b in zip(cuts, cuts[1:]):
            code = crc32(data[a:b])
            # Equal pieces in a row show other bits of their hash, so that different repetitions differ.
            again = (again + 1) % 5 if code == last else 0
            out.append(LETTERS[code >> 6 * again & 63])
            last = code
        return "".join(out)

    return f"{LEAST_BLOCK << size}:{signature(size)}:{signature(size + 1)}"


def _cuts(ends: np.ndarray, doublings: np.ndarray, k: int, length: int) -> list[int]:
    """Where pieces begin and end at the least block size doubled ``k`` times."""
    shortest, longest, cuts = SHORT_PIECE * (LEAST_BLOCK << k), LONG_PIECE * (LEAST_BLOCK << k), [0]
    for end in [*(ends[doublings >= k] + 1).tolist(), length]:
        while end - cuts[-1] > longest:
            first, last = np.searchsorted(ends, [cuts[-1] + int(shortest), cuts[-1] + longest])
            near = doublings[first:last]
            cuts.append(int(ends[last - 1 - np.argmax(near[::-1])]) + 1 if len(near) else cuts[-1] + longest)
        if end - cuts[-1] >= shortest or cuts[-1] < end == length:
            cuts.append(end)
    return cuts


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and replacements between a signature and another, a column at a time as bits."""
    if not a:
        return len(b)
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    for c in b:
        match = where.get(c, 0)
        across = (((match & up) + up) ^ up) | match | down
        more, less = down | ~(across | up) & full, up & across
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 | 1, less << 1
        up, down = (less | ~((match | down) | more)) & full, more & (match | down) & full
    return distance


def _alike(a: str, b: str) -> float:
    if a == b:
        return 1.0
    run = min(COMMON_RUN, len(a), len(b))
    if not run or {a[i:i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i:i + run] for i in range(len(b) - run + 1)):
        return 0.0
    return 1 - edit_distance(a, b) / max(len(a), len(b))


def likeness(a: str, b: str) -> float:
    """From 0 to 1; 1 for equal fingerprints, 0 where no block size is common."""
    if a == b:
        return 1.0
    (size_a, *of_a), (size_b, *of_b) = a.split(":"), b.split(":")
    at_a = {int(size_a): of_a[0], 2 * int(size_a): of_a[1]}
    at_b = {int(size_b): of_b[0], 2 * int(size_b): of_b[1]}
    return max((_alike(at_a[k], at_b[k]) for k in at_a.keys() & at_b.keys()), default=0.0)


def _with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``range, head, no_id, id, tie, text``, sorted within ranges of ids; each range ends with the next one's first row.

    Only that first row is sent twice, so the texts are shuffled once."""
    text = text_of(text_col)
    keys = docs.select(F.col(id_col).cast("double").alias("at"))
    n = keys.count()
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(n / RANGE_ROWS))
    cuts = keys.where("at is not null").approxQuantile("at", [i / parts for i in range(1, parts)], 0.1 / parts) if n else []
    ranges = Bucketizer(splits=[-math.inf, *sorted(set(cuts) or {0.0}), math.inf], inputCol="at", outputCol="range", handleInvalid="keep")
    rows = docs.select(F.coalesce(F.col(id_col).cast("double"), F.lit(math.nan)).alias("at"), F.col(id_col).isNull().alias("no_id"),
                       F.col(id_col).alias("id"), F.xxhash64(text).alias("tie"), text.alias("text"))
    rows = ranges.transform(rows).drop("at")
    key = F.struct("no_id", "id", "tie")
    # One row per range: few enough for the driver, however large the table.
    firsts = sorted(rows.groupBy("range").agg(F.min(key).alias("key")).collect(), key=lambda r: r["range"])
    before = [(r["range"], firsts[i - 1]["range"], r["key"]) for i, r in enumerate(firsts)]
    heads = docs.sparkSession.createDataFrame(before, f"range double, before double, first {rows.select(key.alias('k')).schema['k'].dataType.simpleString()}")
    own = F.struct(F.col("range"), F.lit(False).alias("head"))
    twice = F.array(own, F.struct(F.col("before").alias("range"), F.lit(True).alias("head")))
    placed = rows.join(F.broadcast(heads), "range").withColumn(
        "to", F.explode(F.when(key == F.col("first"), twice).otherwise(F.array(own))))
    return placed.select("to.range", "to.head", "no_id", "id", "tie", "text").repartition(parts, "range").sortWithinPartitions(
        "range", "head", "no_id", "id", "tie")


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of the text whose last quarter gives way to the beginning of the next one."""
    ids = docs.schema[id_col].dataType.simpleString()
    fields = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # range, id, text and fingerprint of the row that waits for its next
        for batch in batches:
            out = []
            for part, head, doc, text in zip(*(batch.column(c).to_pylist() for c in ("range", "head", "id", "text"))):
                if last and last[0] != part:
                    last = None  # a repeated first row of the range before
                if head and not last:
                    continue
                own = fingerprint(text)
                if last:
                    _, before, old, mark = last
                    cut = len(old) // 4
                    edited = old[:len(old) - cut] + text[:cut]
                    other = fingerprint(edited)
                    out.append((before, len(old), sha256(edited.encode()).hexdigest(), mark, other, likeness(mark, other), likeness(mark, own)))
                last = None if head else (part, doc, text, own)
            columns = list(zip(*out)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    spec = f"id {ids}, {fields}"
    schema = to_arrow_schema(_parse_datatype_string(spec))
    return _with_next(docs, id_col, text_col).mapInArrow(run, spec).withColumnRenamed("id", id_col)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents of a folder and of their edited texts."""
    return compare_edits(spark.read.parquet(f"{folder}/documents.parquet"))
