"""From landed readings and weather to aligned and indexed observations.

A series is one PM2.5 sensor with its location. Its weather hours are the
location's consolidated weather rows from 30 minutes before the sensor's first
reading to 30 minutes after its last (wall clock). Every weather hour takes the
sensor's reading nearest in local time within 30 minutes; observations with a
PM2.5 value are converted to the AQI, and rows without a valid index are
dropped before any feature is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions import with_computed
from hazecast.functions.aqi import pm25_to_aqi
from hazecast.operators.asof import asof_nearest
from hazecast.plans.store import replace_table
from hazecast.schemas import WEATHER_MEASURES
from hazecast.session import published_folder
from hazecast.sources.landed import read_landed
from hazecast.sources.readings import consolidate_readings, timed_lines
from hazecast.sources.weather import weather_history

TOLERANCE_SECONDS = 30 * 60
SERIES = ["sensor_id", "location_id"]
ALIGNED_COLUMNS = SERIES + ["datetime_local"] + WEATHER_MEASURES + ["datetime_utc", "pm25"]


def series_weather_hours(readings: DataFrame, weather: DataFrame, margin_seconds: int = TOLERANCE_SECONDS) -> DataFrame:
    """The weather rows of each series' location within its reading span plus a margin.

    The span of each series is one short row. All of them are sent to the weather hours, which
    so stay where they are, and a location with many sensors is spread like its hours.
    """
    margin = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(margin_seconds))
    spans = readings.groupBy(*SERIES).agg(
        (F.min("datetime_local") - margin).alias("_from"), (F.max("datetime_local") + margin).alias("_to")
    )
    hours = weather.join(F.broadcast(spans), "location_id").where(F.col("datetime_local").between(F.col("_from"), F.col("_to")))
    return hours.select("sensor_id", "location_id", "datetime_local", *WEATHER_MEASURES)


def align(readings: DataFrame, weather: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS) -> DataFrame:
    """Weather hours of every series with datetime_utc and pm25 of the nearest reading.

    Readings without a local time are left out. At equal distance the earlier
    reading wins; among readings at one time the greatest pm25 wins, a missing
    value lowest; the nearest reading wins even when its value is missing.
    """
    timed = readings.where(F.col("datetime_local").isNotNull())
    hours = series_weather_hours(timed, weather, tolerance_seconds)
    right = timed.select("sensor_id", "datetime_local", "datetime_utc", "pm25")
    aligned = asof_nearest(
        hours,
        right.withColumnRenamed("datetime_local", "_reading_local"),
        by=["sensor_id"],
        left_ts="datetime_local",
        right_ts="_reading_local",
        right_cols=["datetime_utc", "pm25"],
        tolerance_seconds=tolerance_seconds,
        prefer=[F.col("pm25").isNull(), -F.col("pm25"), F.col("datetime_utc")],
    )
    return aligned.select(*ALIGNED_COLUMNS)


def with_aqi(aligned: DataFrame) -> DataFrame:
    return with_computed(aligned, aqi=pm25_to_aqi("pm25"))


def index_observations(aligned: DataFrame) -> DataFrame:
    """Drop rows without PM2.5, add the AQI, drop rows without a valid AQI."""
    return with_aqi(aligned.where(F.col("pm25").isNotNull())).where(F.col("aqi").isNotNull())


def missing_aqi(aligned: DataFrame) -> DataFrame:
    """Rows with a PM2.5 value but no valid AQI: the rows cleaning removes."""
    rows = with_aqi(aligned.where(F.col("pm25").isNotNull())).where(F.col("aqi").isNull())
    return rows.select("sensor_id", "location_id", "datetime_local", "datetime_utc", "pm25")


def match_report(aligned: DataFrame) -> DataFrame:
    """Per sensor: weather hours, hours with a PM2.5 value and hours without."""
    return aligned.groupBy("sensor_id", "location_id").agg(
        F.count(F.lit(1)).alias("weather_hours"),
        F.count("pm25").alias("matched"),
        F.count_if(F.col("pm25").isNull()).alias("missing_pm25"),
    )


# Jobs over a folder of landed tables -----------------------------------------------------------


def landed_readings(spark: SparkSession, root: str) -> DataFrame:
    return consolidate_readings(read_landed(spark, root, "reading_chunks"))


def landed_weather(spark: SparkSession, root: str) -> DataFrame:
    return weather_history(read_landed(spark, root, "weather_payloads"))


def landed_alignment(spark: SparkSession, root: str) -> DataFrame:
    # Repeated lines can't change which reading is nearest, so they needn't be found first.
    return align(timed_lines(read_landed(spark, root, "reading_chunks")), landed_weather(spark, root))


def unplaced_readings(readings: DataFrame) -> DataFrame:
    """Readings without a local time, which no weather hour can match."""
    return readings.where(F.col("datetime_local").isNull())


def aligned_observations(spark: SparkSession, root: str) -> DataFrame:
    """Weather hours of every PM2.5 series with their nearest reading.

    Readings without a local time are set aside in the published table ``unplaced_readings``.
    """
    folder = published_folder(spark, root, "unplaced_readings")
    replace_table(unplaced_readings(landed_readings(spark, root)), folder, ["sensor_id", "datetime_utc"])
    return landed_alignment(spark, root)


def indexed_observations(spark: SparkSession, root: str) -> DataFrame:
    """Aligned observations with a PM2.5 value and a valid AQI."""
    return index_observations(landed_alignment(spark, root))


def missing_aqi_rows(spark: SparkSession, root: str) -> DataFrame:
    """Aligned observations whose PM2.5 has no valid AQI."""
    return missing_aqi(landed_alignment(spark, root))


def alignment_match_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, weather hours with and without a PM2.5 reading."""
    return match_report(landed_alignment(spark, root))


def first_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` indexed observations of each series in local-time order."""
    from pyspark.sql import Window

    missing = sum(F.col(c).isNull().cast("int") for c in WEATHER_MEASURES)
    w = Window.partitionBy("sensor_id").orderBy("datetime_local", missing, *WEATHER_MEASURES)
    obs = indexed_observations(spark, root)
    return obs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
