"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, transform


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[Column]:
    """Return the columns whose lowercased names are not in ``excluded``, quoted to allow special characters."""
    excluded = set(excluded)
    return [
        col("`{}`".format(name.replace("`", "``")))
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten ``struct_col`` into top-level columns, replacing existing columns with the same names.

    The struct is computed once per row, even if a later filter uses its fields.
    """
    fields = inline(array(struct_col))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``func``. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(expr), lambda value: func(value))[0]
