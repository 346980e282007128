"""Integer vectors, cut into parts of bounded size for searches of some rows against all rows.

Components are multiplied by a scale and rounded down, so inner products are exact integers and ties are
real. Rows without an id, without a vector, or with a null or non-finite component take no part. Of rows
with equal ids, the one with the smallest vector counts. Shorter vectors count as if zeros followed. Inner
products must fit 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import stored


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int, *more: str) -> DataFrame:
    """``id, vector`` and the columns ``more``, all without nulls, as a stored table."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale))
    cols = [F.col(id_col).cast("long").alias("id"), whole.alias("vector"), *more]
    usable = rows.where(F.forall(F.col(vector_col).cast("array<double>"), finite)).select(*cols).dropna()
    found = stored(usable.groupBy("id").agg(F.min(F.struct("vector", *more)).alias("row")).select("id", "row.*"), "vectors")
    sizes = found.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if sizes[0] == sizes[1]:
        return found
    return found.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(sizes[1]) - F.size("vector"))))


def part_count(rows: DataFrame, size: int) -> int:
    """Parts of about ``size`` rows."""
    return -(-rows.count() // size) or 1


def part_of(id_col: str, parts: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(parts)).cast("int")


def first_rows(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """The ``k`` rows of each key with the highest score, ties to the smaller ``other``, with their ``rank``.
    Spark keeps the first k of each task before it brings a key together."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def matrix(table: pa.Table, name: str = "vector") -> np.ndarray:
    """A column of equally long lists as one row each."""
    values = table[name].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def exact_type(vectors: np.ndarray, others: np.ndarray) -> type:
    """Floating point where it holds every inner product exactly, since that is much faster."""
    most = lambda v: float(np.abs(v.astype(float)).max(initial=0))
    return np.float64 if most(vectors) * most(others) * vectors.shape[1] < 2 ** 53 else np.int64
