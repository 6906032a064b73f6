"""Column expressions shared by the reports.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,8)"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, places: int) -> Column:
    """Round a double half to even on the scaled value, as NumPy does."""
    scale = float(10**places)
    return F.rint(col_of(c).cast("double") * scale) / scale


def money_sum(c) -> Column:
    """Exact decimal sum as a double; NULLs ignored, 0 when there is no value."""
    return F.coalesce(F.sum(col_of(c)).cast("double"), F.lit(0.0))


def count_sum(c) -> Column:
    """Integer sum as a bigint; NULLs ignored, 0 when there is no value."""
    return F.coalesce(F.sum(col_of(c)).cast("bigint"), F.lit(0).cast("bigint"))


def percent(numerator, denominator) -> Column:
    """100 * numerator / denominator in doubles, NULL when the denominator is 0."""
    return F.try_divide(col_of(numerator).cast("double") * 100.0, col_of(denominator).cast("double"))


def first_by_lowest(value, order) -> Column:
    """The value of ``value`` on the row with the lowest ``order`` among rows where it is set."""
    v = col_of(value)
    return F.min_by(v, F.when(v.isNotNull(), col_of(order)))
