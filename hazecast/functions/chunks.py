"""Month-long backfill request chunks and their labels.

A sensor's reported period [S, E) is cut into chunks that start on S and then
each one calendar month after the previous start. Stepping from the previous
start (not from S) means a start clipped to a shorter month stays clipped: a
start on 31 January gives 28 February and then 28 March.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.timeparse import utc_date, utc_midnight


def chunk_starts(start: Column, end: Column) -> Column:
    """Array of chunk starts from ``start`` stepping one month from the previous start.

    The array holds every start before ``end``; its length is bounded by the
    number of months in [start, end).
    """
    months = F.months_between(end, start).cast("int") + F.lit(2)
    stepped = F.aggregate(
        F.sequence(F.lit(1), F.greatest(months, F.lit(1))),
        F.array(start),
        lambda acc, _: F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), 1))),
    )
    return F.filter(stepped, lambda d: d < end)


def chunk_label(d: Column | str) -> Column:
    """'YYYY_MM' of a chunk start."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "yyyy_MM")


def backfill_windows(sensors: DataFrame) -> DataFrame:
    """One row per sensor and month-long chunk of its reported period.

    S is the UTC date of datetime_first and E the UTC date of datetime_last
    plus one day; sensors without both give no rows. Columns: sensor_id,
    chunk_no from 0, chunk_start, chunk_end (DATE), from_utc, to_utc (00:00
    UTC of those dates) and label.
    """
    bounded = sensors.where(F.col("datetime_first").isNotNull() & F.col("datetime_last").isNotNull()).select(
        "sensor_id",
        utc_date("datetime_first").alias("_s"),
        F.date_add(utc_date("datetime_last"), 1).alias("_e"),
    )
    chunks = bounded.select(
        "sensor_id", "_e", F.posexplode(chunk_starts(F.col("_s"), F.col("_e"))).alias("chunk_no", "chunk_start")
    )
    chunk_end = F.least(F.add_months("chunk_start", 1), F.col("_e"))
    return chunks.select(
        "sensor_id",
        F.col("chunk_no").cast("int"),
        "chunk_start",
        chunk_end.alias("chunk_end"),
        utc_midnight("chunk_start").alias("from_utc"),
        utc_midnight(chunk_end).alias("to_utc"),
        chunk_label("chunk_start").alias("label"),
    )
