"""Consolidating landed PM2.5 chunk files into one readings table.

Landed chunk files overlap at chunk boundaries, some lines repeat exactly and
revision files repeat a sensor and time with another value. Consolidation keeps
one copy of each distinct line, compared on its text as landed (so one instant
written in two text forms stays twice and revisions stay next to the original),
then parses the times once. Lines whose time text is not a valid time are set
aside in a quarantine table instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import with_computed
from hazecast.functions.timeparse import parse_instant, wall_clock

LINE_COLUMNS = ["location_id", "sensor_id", "datetime_utc", "datetime_local", "pm25"]
READING_COLUMNS = LINE_COLUMNS


def _with_parsed_times(lines: DataFrame) -> DataFrame:
    return with_computed(lines, _utc=parse_instant("datetime_utc"), _local=wall_clock("datetime_local"))


def _bad_time() -> F.Column:
    return F.col("_utc").isNull() | (F.col("datetime_local").isNotNull() & F.col("_local").isNull())


def quarantined_lines(chunks: DataFrame) -> DataFrame:
    """Landed lines whose UTC or local time text does not parse, as landed."""
    return _with_parsed_times(chunks).where(_bad_time()).drop("_utc", "_local")


# Columns that keep a consolidated reading's line as landed, for comparing lines later.
TEXT_COLUMNS = ["utc_text", "local_text", "pm25_landed"]


def timed_lines(chunks: DataFrame, keep_text: bool = False) -> DataFrame:
    """Every landed line with a valid time, repeats included, in the columns of ``consolidate_readings``."""
    timed = _with_parsed_times(chunks).where(~_bad_time())
    text = (
        [F.col("datetime_utc").alias("utc_text"), F.col("datetime_local").alias("local_text"), F.col("pm25").alias("pm25_landed")]
        if keep_text
        else []
    )
    return timed.select(
        "location_id",
        "sensor_id",
        F.col("_utc").alias("datetime_utc"),
        F.col("_local").alias("datetime_local"),
        F.nanvl("pm25", F.lit(None).cast("double")).alias("pm25"),
        *text,
    )


def consolidate_readings(chunks: DataFrame, keep_text: bool = False) -> DataFrame:
    """One row per distinct landed line with parsed times and NaN read as null.

    Columns: location_id, sensor_id, datetime_utc TIMESTAMP,
    datetime_local TIMESTAMP_NTZ, pm25 DOUBLE. Out-of-range values stay; they
    are judged when converted to an index. With ``keep_text`` the landed texts
    and value are kept as well (TEXT_COLUMNS), so that lines arriving later can
    be compared as landed.
    """
    # Deduplicate on the texts before parsing: the aggregate then holds only
    # its grouping keys, so every use of the readings within one plan shares
    # one shuffle, and the times are parsed after it on the deduplicated lines.
    return timed_lines(chunks.select(*LINE_COLUMNS).distinct(), keep_text)


def readings_in_window(readings: DataFrame, location_id: int, utc_from: str, utc_to: str) -> DataFrame:
    """Readings of one location with ``utc_from <= datetime_utc < utc_to``.

    The bounds are zoned ISO texts, so the window does not move with the
    session time zone. On a stored readings table the predicates reach the
    Parquet scan.
    """
    lo = F.lit(utc_from).cast("timestamp")
    hi = F.lit(utc_to).cast("timestamp")
    return readings.where(
        (F.col("location_id") == F.lit(location_id))
        & (F.col("datetime_utc") >= lo)
        & (F.col("datetime_utc") < hi)
    )


def revised_readings(chunks: DataFrame) -> DataFrame:
    """Each line of a revision file next to the line it revises.

    A file ``x_rev.csv`` revises ``x.csv``; of several lines for the same sensor and
    instant there, the one landed last counts, then the one with the greatest value. Repeated revisions count once,
    and those that revise nothing stay, with nulls. Lines without a valid time are left out.
    """
    timed = chunks.select(
        "sensor_id", parse_instant("datetime_utc").alias("datetime_utc"), "source_file",
        F.nanvl("pm25", F.lit(None).cast("double")).alias("pm25"), "landed_at",
    ).where("datetime_utc IS NOT NULL")
    is_revision = F.col("source_file").endswith("_rev.csv")
    revisions = timed.where(is_revision).distinct().select(
        "sensor_id", "datetime_utc", F.regexp_replace("source_file", r"_rev\.csv$", ".csv").alias("original_file"),
        F.col("source_file").alias("revision_file"), F.col("pm25").alias("revised_pm25"), F.col("landed_at").alias("revised_at"),
    )
    latest = F.max(F.struct("landed_at", "pm25")).alias("original")  # a null value is the least
    originals = timed.where(~F.coalesce(is_revision, F.lit(True))).groupBy(
        "sensor_id", "datetime_utc", F.col("source_file").alias("original_file")
    ).agg(latest)
    delay = (F.unix_micros("revised_at") - F.unix_micros("original.landed_at")) / 3_600_000_000
    return revisions.join(originals, ["sensor_id", "datetime_utc", "original_file"], "left").select(
        "sensor_id", "datetime_utc", "revision_file", F.col("original.pm25").alias("original_pm25"), "revised_pm25", delay.alias("delay_hours")
    )
