"""Exact sums and rounding of energy values.

Doubles are summed as DECIMAL so the result does not depend on row order or
partitioning, and rounded once, half to even, at the end. What a decimal of this
size cannot hold, digits beyond the tenth place and values of 1e18 or more, is summed
as a double beside it, so no accepted number is lost or stops a query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale of the exact sum: inputs carry at most ten decimal places.
EXACT_SUM_TYPE = "decimal(28,10)"


def exact(col: Column) -> Column:
    """The part of a double that the exact sum holds; 0 for one that is too large for it."""
    value = col.cast("double")
    return F.when(value.isNotNull(), F.coalesce(value.try_cast(EXACT_SUM_TYPE), F.lit(0).cast(EXACT_SUM_TYPE)))


def remainder(col: Column) -> Column:
    """The part of a double that ``exact`` leaves out; 0 for ordinary readings."""
    return col.cast("double") - exact(col).cast("double")


def total(col: Column) -> Column:
    """Sum of a double column, as a double."""
    return exact_sum(col).cast("double") + F.sum(remainder(col))


def rounded(exact_part: Column, rest: Column) -> Column:
    """A sum in two parts, rounded to 4 places; exact before rounding unless there is a remainder."""
    return F.when(rest == 0, round4(exact_part)).otherwise(F.bround(exact_part.cast("double") + rest, 4))


def rounded_total(col: Column) -> Column:
    """Sum of a double column, rounded to 4 places."""
    return rounded(exact_sum(col), F.sum(remainder(col)))


def exact_sum(col: Column) -> Column:
    """Order-independent sum of a double column, as DECIMAL."""
    return F.sum(exact(col))


def as_double(col: Column) -> Column:
    return col.cast("double")


def round4(col: Column) -> Column:
    """Round half to even to 4 places and return a double."""
    return F.bround(col, 4).cast("double")
