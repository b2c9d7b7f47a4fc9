"""Equi-joins on key columns that may share lineage with the other side.

The right side's key columns are renamed before the join, so both sides may
come from the same DataFrame (a self-join of a summary back onto its rows)
without ambiguous references. Plain equality keeps Spark's hash
partitioning of the key columns, so a join on the keys a window or an
aggregate already shuffled by needs no further exchange. A null key never
matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEMI = {"left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"}


def keyed_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` by equality; key columns appear once (the left side's)."""
    renamed = right.select(*[F.col(c).alias(f"__right_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"__right_{k}") for k in keys])
    joined = left.join(renamed, cond, how)
    if how in _SEMI:
        return joined
    return joined.drop(*[f"__right_{k}" for k in keys])
