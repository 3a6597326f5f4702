"""Landed hourly weather payloads to one hourly weather table.

A payload holds eight parallel arrays (local time and seven measures). It can
be unzipped only when ``hourly`` and all eight arrays are present and have the
same length; other payloads are quarantined with their reason. Each request
ends on the next one's start date, so boundary days arrive twice, and some
requests landed twice: the unzipped rows are deduplicated on all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.timeparse import wall_clock
from hazecast.schemas import WEATHER_MEASURES, WEATHER_VARIABLES

WEATHER_COLUMNS = ["location_id", "datetime_local"] + WEATHER_MEASURES



def _measure_arrays() -> list[F.Column]:
    return [F.col(f"hourly.{src}") for src, _ in WEATHER_VARIABLES]


def _time_array() -> F.Column:
    return F.col("hourly.time")


def _size_or_null(arr: F.Column) -> F.Column:
    return F.when(arr.isNotNull(), F.size(arr))


def _missing() -> F.Column:
    cond = F.col("hourly").isNull() | _time_array().isNull()
    for arr in _measure_arrays():
        cond = cond | arr.isNull()
    return cond


def _lengths_differ() -> F.Column:
    n = F.size(_time_array())
    cond = F.lit(False)
    for arr in _measure_arrays():
        cond = cond | (F.size(arr) != n)
    return cond


def is_valid_payload() -> F.Column:
    """True when every array is present and all have the time array's length."""
    return ~_missing() & ~_lengths_differ()


def invalid_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct payload that cannot be unzipped, with its reason.

    reason is 'missing' when ``hourly`` or one of its arrays is null, else
    'length'; time_len is the time array's length; min_len and max_len are the
    shortest and longest measure arrays, null arrays ignored.
    """
    sizes = [_size_or_null(a) for a in _measure_arrays()]
    bad = payloads.where(~F.coalesce(is_valid_payload(), F.lit(False))).distinct()
    return bad.select(
        "location_id",
        "start_date",
        "end_date",
        "landed_at",
        F.when(_missing(), F.lit("missing")).otherwise(F.lit("length")).alias("reason"),
        _size_or_null(_time_array()).alias("time_len"),
        F.least(*sizes).alias("min_len"),
        F.greatest(*sizes).alias("max_len"),
    )


def unzip_hourly(payloads: DataFrame) -> DataFrame:
    """One row per array position of each valid payload, measures renamed.

    Invalid payloads give no rows; Spark would otherwise pad short arrays with
    nulls and invent readings.
    """
    valid = payloads.where(F.coalesce(is_valid_payload(), F.lit(False)))
    exploded = valid.select("location_id", "hourly", F.posexplode(_time_array()).alias("_pos", "_time"))
    return exploded.select(
        "location_id",
        wall_clock("_time").alias("datetime_local"),
        *[F.get(F.col(f"hourly.{src}"), F.col("_pos")).alias(dst) for src, dst in WEATHER_VARIABLES],
    )


def weather_history(payloads: DataFrame) -> DataFrame:
    """Deduplicated hourly weather: rows equal in all nine columns kept once."""
    return unzip_hourly(payloads).dropDuplicates(WEATHER_COLUMNS)


def weather_in_window(weather: DataFrame, location_id: int, first_date: str, last_date: str) -> DataFrame:
    """Weather of one location on local dates ``first_date`` to ``last_date``, both included."""
    lo = F.lit(first_date).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(last_date).cast("date"), 1).cast("timestamp_ntz")
    return weather.where(
        (F.col("location_id") == F.lit(location_id))
        & (F.col("datetime_local") >= lo)
        & (F.col("datetime_local") < hi)
    )
