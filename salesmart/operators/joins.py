"""Join helpers.

Equality joins on ids use ordinary ``=`` (NULL ids never match). Re-joining aggregates on group
keys must treat NULL as a group of its own, so :func:`join_on_groups` joins with ``<=>``; Spark
still plans these as hash or sort-merge equi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two frames on group keys with NULL matching NULL; the keys appear once, from ``left``."""
    if not keys:
        raise ValueError("join_on_groups needs at least one key")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("full", "outer", "full_outer", "fullouter", "right", "right_outer", "rightouter"):
        others = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
        joined = joined.select(*[F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) for k in keys], *others)
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])
