"""Nearest as-of join within a tolerance, by looking to both sides in one sorted series.

Every left row takes the right row of the same key that is nearest in time, if
it lies within the tolerance (inclusive). At equal distance the earlier right
row wins; among right rows at one time the caller's preference decides. The
nearest right row wins even when its values are missing.

Plan: both sides are put into one table, hash-partitioned by key and sorted by
time. Each left row then looks back to the last right row and ahead to the next
one. No side is joined, so none is ever broadcast, and later windows over the same key need
no further exchange. A task holds the rows of some keys, whose number is bounded by the
length of their history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazecast.functions import with_computed
from hazecast.functions.timeparse import epoch_micros


def time_micros(df: DataFrame, ts: str) -> Column:
    """Microseconds since the epoch of a timestamp column, on its own clock."""
    dtype = df.schema[ts].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return epoch_micros(ts)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col(ts))
    return F.col(ts).cast("long")


def asof_nearest(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    left_ts: str,
    right_ts: str,
    right_cols: list[str],
    tolerance_seconds: int = 1800,
    prefer: list[Column] | None = None,
) -> DataFrame:
    """``left`` with ``right_cols`` of the nearest right row (null without one).

    ``prefer`` orders right rows that share one time: ascending expressions
    over right columns, the smallest wins. Each left row appears exactly once in
    the result; right rows may repeat.
    """
    tol = int(tolerance_seconds) * 1_000_000
    ranks = {f"_p{i}": c for i, c in enumerate(prefer or [])}
    values = {f"_v{i}": F.col(c) for i, c in enumerate(right_cols)}

    l = left.withColumn("_time", time_micros(left, left_ts)).withColumn("_is_left", F.lit(True))
    r = right.select(
        *by, time_micros(right, right_ts).alias("_time"), F.lit(False).alias("_is_left"), *[c.alias(name) for name, c in (ranks | values).items()]
    ).dropna(subset=[*by, "_time"])
    both = l.unionByName(r, allowMissingColumns=True)

    # At one time right rows come first, the preferred one ahead of the others, which are passed over.
    series = f"OVER (PARTITION BY {', '.join(f'`{k}`' for k in by)} ORDER BY {', '.join(['_time', '_is_left', *ranks, *values])})"
    leads = ~F.col("_is_left") & ~F.expr(f"lag(_time) {series}").eqNullSafe(F.col("_time"))
    both = both.withColumn("_found", F.when(leads, F.struct("_time", *values)))
    both = both.withColumn("_before", F.expr(f"lag(_found) IGNORE NULLS {series}")).withColumn("_after", F.expr(f"lead(_found) IGNORE NULLS {series}"))

    back, ahead = F.col("_time") - F.col("_before._time"), F.col("_after._time") - F.col("_time")
    nearest = F.when((back <= tol) & (ahead.isNull() | (back <= ahead)), F.col("_before")).when(ahead <= tol, F.col("_after"))
    matched = with_computed(both.where("_is_left"), _nearest=nearest)
    return matched.select(*left.columns, *[F.col(f"_nearest._v{i}").alias(c) for i, c in enumerate(right_cols)])
