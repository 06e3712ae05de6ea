"""Arithmetic that behaves the same with and without Spark's ANSI mode."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, nullif

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the exact integer quotient of numbers or intervals, truncated toward zero."""
    return call_function("div", dividend, divisor)


def integer_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total / count`` truncated to an integer, or 0 if ``count`` is 0."""
    return coalesce(integer_divide(total, nullif(count, lit(0))), lit(0))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def share_of_total(value_col: str, *group_cols: str) -> Column:
    """Return each row's fraction of its group total. Intended for pre-aggregated rows."""
    return col(value_col) / F.sum(value_col).over(Window.partitionBy(*group_cols))
