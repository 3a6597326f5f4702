"""Per-series window features: lags, rolling statistics, leads and hourly labels.

A series is the rows of one key (a sensor) in time order. Lags, rolling frames
and the single lead target count *rows* and step over time gaps; the hourly
labels count *clock hours* and are null at a gap. All of them are partitioned
by the same keys, so Spark plans a single exchange for the whole feature set. One aligned series holds at most one row per weather
hour of its sensor's history, so a window partition is bounded by the length
of the history, not by the size of the data set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.session import shared_root
from hazecast.functions.timeparse import epoch_micros

HOUR_MICROS = 3_600_000_000


def series_window(keys: list[str], ts: str | list[str]):
    """``Window.partitionBy(*keys).orderBy(*ts)``; with no keys one global series."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(*([ts] if isinstance(ts, str) else ts))


def lag_columns(col: str, keys: list[str], ts: str | list[str], lags=(1, 3, 6, 12, 24)) -> list[Column]:
    """``{col}_lag_k``: the value k rows earlier, null when fewer rows precede."""
    w = series_window(keys, ts)
    return [F.lag(col, k).over(w).alias(f"{col}_lag_{k}") for k in lags]


def rolling_columns(col: str, keys: list[str], ts: str | list[str], sizes=(6, 12, 24), whole: bool = False) -> list[Column]:
    """``{col}_mean_n`` and ``{col}_std_n`` over the current row and n-1 before it.

    Null until the frame holds n values; the standard deviation is the sample
    one and is 0 for a constant frame. With ``whole``, for integers below a million, both come from
    differences of running sums, which are exact, and so cost the same for frames of any size.
    """
    out = []
    for n in sizes:
        if whole:
            count, total, squares = _frame_sums(col, series_window(keys, ts), n)
            mean, std = total / n, F.sqrt((squares * n - total * total) / (n * (n - 1)))
        else:
            f = series_window(keys, ts).rowsBetween(1 - n, 0)
            count, mean, std = F.count(col).over(f), F.avg(col).over(f), F.stddev_samp(col).over(f)
        full = count == F.lit(n)
        out.append(F.when(full, mean).alias(f"{col}_mean_{n}"))
        out.append(F.when(full, std).alias(f"{col}_std_{n}"))
    return out


def _frame_sums(col: str, series, n: int) -> list[Column]:
    """Count, sum and sum of squares of the integers ``col`` in the current row and n-1 before it."""
    value = F.col(col).cast("long")
    upto, before = (series.rowsBetween(Window.unboundedPreceding, end) for end in (0, -n))
    sums = [F.count(col), F.sum(value), F.sum(value * value)]
    return [s.over(upto) - F.coalesce(s.over(before), F.lit(0)) for s in sums]


def lead_column(col: str, keys: list[str], ts: str | list[str], steps: int = 72, name: str = "target_aqi") -> Column:
    """The value ``steps`` rows later, null when fewer rows follow."""
    return F.lead(col, steps).over(series_window(keys, ts)).alias(name)


def hourly_labels(
    col: str, keys: list[str], order: str, horizons: int = 72, scale: int = 1, spread: int = 0
) -> list[Column]:
    """Columns 1..horizons: ``col`` of the series row at exactly t + h hours, else null.

    ``order`` is the window order key: the time in microseconds times
    ``scale`` plus a tie-break in [0, spread] (``scale`` 1 and ``spread`` 0 when
    times never repeat; otherwise ``scale`` > 2 * spread + 1). The frame of
    horizon h spans exactly the keys of time t + h hours, so each label is a
    window function of its own and all of them are computed in the same pass
    as the other features. Rows repeating a time carry one value.
    """
    if spread and scale <= 2 * spread + 1:
        raise ValueError("scale must exceed 2 * spread + 1")
    w = series_window(keys, order)
    out = []
    for h in range(1, horizons + 1):
        centre = scale * h * HOUR_MICROS
        out.append(F.first(col).over(w.rangeBetween(centre - spread, centre + spread)))
    return out


def with_hourly_labels(df: DataFrame, col: str, keys: list[str], ts: str, horizons: int = 72, name: str = "target_aqi", keep: str | None = None) -> DataFrame:
    """``df`` with an array of ``col`` at exactly 1..horizons hours after ``ts``, null at a gap.

    The rows of a day are grouped next to an array of its 24 hours. The arrays of the day and of
    those after it hold the labels of all its rows, so the work per row hardly grows with
    ``horizons``, as it does with ``hourly_labels``. Times that are not whole hours apart are kept apart. Rows
    repeating a time carry one value. Rows whose boolean column ``keep`` isn't true supply
    labels to others, but are left out. A table partitioned by ``keys`` is not exchanged again.
    """
    timed = df.withColumn("_micros", epoch_micros(ts)).withColumn("_phase", F.expr(f"pmod(_micros, {HOUR_MICROS}L)"))
    timed = timed.withColumn("_day", F.expr(f"floor((_micros - _phase) div {HOUR_MICROS}L / 24)"))
    timed = timed.withColumn("_hour", F.expr(f"CAST((_micros - _phase) div {HOUR_MICROS}L - 24 * _day AS INT)"))
    rest = [c for c in df.columns if c not in (*keys, keep)]
    row = F.struct("_hour", *rest)
    hours = [F.max(F.when(F.col("_hour") == h, F.col(col))).alias(f"_{h}") for h in range(24)]
    days = timed.groupBy(*keys, "_phase", "_day").agg(F.collect_list(F.when(F.col(keep), row) if keep else row).alias("_rows"), *hours)
    days = days.select(*keys, "_phase", "_day", "_rows", F.array(*[f"_{h}" for h in range(24)]).alias("_0"))

    later = range(1, (horizons + 23) // 24 + 1)
    w = series_window([*keys, "_phase"], "_day")
    days = days.select("*", *[F.first("_0").over(w.rangeBetween(d, d)).alias(f"_{d}") for d in later])
    gap = F.array_repeat(F.lit(None).cast(df.schema[col].dataType), 24)
    days = days.select(*keys, "_rows", F.concat("_0", *[F.coalesce(f"_{d}", gap) for d in later]).alias("_values"))
    labels = F.slice("_values", F.col("_hour") + 2, horizons).alias(name)
    return days.select(*keys, "_values", F.inline("_rows")).select(*[c for c in df.columns if c != keep], labels)


def global_positions(df: DataFrame, ts: str, partitions: int | None = None, name: str = "position") -> DataFrame:
    """Zero-based position of every row of one unkeyed series, ordered by ``ts``.

    A window without keys would move the whole series into one task. Instead
    the rows are range-partitioned by time and numbered inside their
    partition; each partition's offset is the row count of the partitions
    before it, taken from a table with one row per partition.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, F.col(ts)).sortWithinPartitions(ts)
    ids = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    ids = ids.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # Range bounds are sampled anew for each job, so rows and counts must come from one stored run.
    shared_root(df.sparkSession)
    ids = ids.checkpoint()
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return ids.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_offset") + F.col("_local")).cast("long").alias(name)
    )


def row_ordinal(keys: list[str], ts: str | list[str], name: str = "position") -> Column:
    """Dense zero-based position in the series."""
    return (F.row_number().over(series_window(keys, ts)) - 1).cast("long").alias(name)


def hourly_gaps(df: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """Runs of missing whole hours between consecutive rows more than an hour apart."""
    w = series_window(keys, ts)
    nxt = df.select(*keys, F.col(ts).alias("_t"), F.lead(ts, 1).over(w).alias("_next"))
    t0 = epoch_micros("_t")
    t1 = epoch_micros("_next")
    gaps = nxt.where(F.col("_next").isNotNull() & ((t1 - t0) > F.lit(HOUR_MICROS)))
    start = F.col("_t") + F.expr("INTERVAL 1 HOUR")
    end = F.col("_next") - F.expr("INTERVAL 1 HOUR")
    span = epoch_micros("gap_end") - epoch_micros("gap_start")
    return (
        gaps.select(*keys, start.alias("gap_start"), end.alias("gap_end"))
        .withColumn("missing_hours", (F.floor(span / F.lit(HOUR_MICROS)) + 1).cast("long"))
    )
