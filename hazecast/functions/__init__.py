"""Column expressions: AQI conversion, timestamp parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, each computed once for every row.

    After ``withColumn`` Spark copies a column's expression to every place where a later filter
    names it, so a costly one would be computed many times.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline_outer(F.array(values)))
