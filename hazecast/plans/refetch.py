"""Which weather requests to send again, because readings found no weather hour and are lost to training."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators.asof import asof_nearest
from hazecast.plans.observations import TOLERANCE_SECONDS, landed_readings, landed_weather
from hazecast.sources.landed import read_landed
from hazecast.sources.weather import invalid_payloads

#: Weather is requested month by month, from this day on and up to the last one.
FIRST_DAY = datetime.date(2019, 5, 23)
LAST_DAY = datetime.date(2025, 3, 4)


def refetch_plan(
    readings: DataFrame, weather: DataFrame, failed: DataFrame, locations: DataFrame, first: datetime.date = FIRST_DAY, last: datetime.date = LAST_DAY
) -> DataFrame:
    """Per location and monthly request, the readings without weather within 30 minutes and the payloads that failed.

    Requests start on the day of the month of ``first``; readings outside ``first`` to ``last`` are left out.
    """
    timed = readings.where("pm25 IS NOT NULL AND datetime_local IS NOT NULL").groupBy("location_id", "datetime_local").agg(F.count("*").alias("n"))
    hours = weather.select("location_id", F.col("datetime_local").alias("hour")).distinct()
    matched = asof_nearest(timed, hours, ["location_id"], "datetime_local", "hour", ["hour"], TOLERANCE_SECONDS)
    day = F.to_date("datetime_local")
    month = F.trunc(F.date_sub(day, first.day - 1), "month")
    stranded = matched.where(F.col("hour").isNull() & day.between(F.lit(first), F.lit(last))).select(
        "location_id", "n", F.date_add(month, first.day - 1).alias("start_date"),
        F.least(F.date_add(F.add_months(month, 1), first.day - 1), F.lit(last)).alias("end_date"),
    )
    plan = stranded.groupBy("location_id", "start_date", "end_date").agg(F.sum("n").alias("stranded_readings"))
    failures = failed.groupBy("location_id", "start_date").agg(F.count("*").alias("failed_payloads"))
    places = locations.select("location_id", "latitude", "longitude")
    return plan.join(failures, ["location_id", "start_date"], "left").join(places, "location_id", "left").select(
        "location_id", "start_date", "end_date", "latitude", "longitude", "stranded_readings", F.coalesce("failed_payloads", F.lit(0)).alias("failed_payloads")
    )


def weather_refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """The weather requests to send again, with the readings that wait for them."""
    failed = invalid_payloads(read_landed(spark, root, "weather_payloads"))
    return refetch_plan(landed_readings(spark, root), landed_weather(spark, root), failed, read_landed(spark, root, "locations"))
