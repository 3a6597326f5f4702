"""Timestamp text handling that does not depend on the session time zone.

Landed readings carry two texts per reading: the UTC instant
(``2024-01-01T00:00:00Z`` or ``2024-01-01 00:00:00+00:00``) and the local wall
clock with its offset (``2024-01-01T05:00:00+05:00``). The instant becomes a
``TIMESTAMP``; the local text becomes a ``TIMESTAMP_NTZ`` that keeps the clock
reading (05:00) and drops the offset. Text that is not a valid time gives
null, and callers quarantine such rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions import as_column

# ISO 8601 date and time with 'T' or a space, optional seconds and fraction,
# and an explicit zone ('Z' or +hh:mm / -hh:mm).
ZONED_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$"
# The same without the zone requirement: a zone, if present, is dropped.
LOCAL_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"

NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_instant(text: Column | str) -> Column:
    """UTC instant of zoned ISO text as TIMESTAMP; null when invalid or zoneless."""
    t = as_column(text)
    return F.when(t.rlike(ZONED_ISO), t.try_cast("timestamp"))


def wall_clock(text: Column | str) -> Column:
    """Local wall clock of ISO text as TIMESTAMP_NTZ, offset dropped, fraction kept."""
    t = as_column(text)
    return F.when(t.rlike(LOCAL_ISO), t.try_cast("timestamp_ntz"))


def parse_mixed_timestamp(text: Column | str, formats=(), kind: str = "timestamp_ntz") -> Column:
    """First successful parse among ISO text and the given datetime patterns."""
    t = as_column(text)
    # A zone-less pattern parses in the session zone; casting back to a wall
    # clock in the same zone keeps the clock reading.
    tries = [t.try_cast(kind)] + [F.try_to_timestamp(t, F.lit(fmt)).cast(kind) for fmt in formats]
    return F.coalesce(*tries)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds of a TIMESTAMP_NTZ since 1970-01-01 00:00 on the same clock."""
    return F.expr(f"timestampdiff(MICROSECOND, {NTZ_EPOCH}, {_sql(ts)})")


def _sql(c: Column | str) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name")


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of a TIMESTAMP, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_column(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """00:00 UTC of a DATE as a TIMESTAMP, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(as_column(d)).cast("long") * F.lit(86_400))


def shift_hours(ts: Column | str, hours: int | Column) -> Column:
    """Timestamp plus a whole number of hours."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return as_column(ts) + F.make_dt_interval(F.lit(0), h)


def text_form(text: Column | str) -> Column:
    """The shape of a text: every ASCII digit replaced by '9'."""
    return F.regexp_replace(as_column(text), "[0-9]", "9")


def calendar_parts(ts: Column | str) -> list[Column]:
    """hour, day, month, year, day_of_week (Monday 0) and is_weekend of a wall clock."""
    t = as_column(ts)
    dow = F.weekday(t)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        dow.alias("day_of_week"),
        (dow >= 5).cast("int").alias("is_weekend"),
    ]
