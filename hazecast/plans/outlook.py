"""What issued AQI forecasts say about cities, and whether they warned of unhealthy air."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.functions.timeparse import epoch_micros, shift_hours
from hazecast.operators.windows import HOUR_MICROS
from hazecast.plans.observations import indexed_observations
from hazecast.sources.landed import read_landed

#: The AQI from which air is unhealthy for everyone.
UNHEALTHY = 151


def _usable(forecasts: DataFrame) -> DataFrame:
    return forecasts.distinct().where(F.col("predicted_aqi").isNotNull() & ~F.isnan("predicted_aqi"))


def outlook(forecasts: DataFrame, sensors: DataFrame, locations: DataFrame) -> DataFrame:
    """A city's AQI for each of the three days after an issue: every sensor weighs the same, however many hours it has.

    Sensors of a location that is unlisted or has no locality are left out. Of tied greatest values the earliest counts.
    """
    days = _usable(forecasts).where("horizon BETWEEN 1 AND 72").withColumn("day", F.ceil(F.col("horizon") / 24).cast("int"))
    per_sensor = days.groupBy("model_version", "sensor_id", "issued_local", "day").agg(
        F.avg("predicted_aqi").alias("mean"), F.max(F.struct("predicted_aqi", (-F.col("horizon")).alias("earlier"))).alias("worst")
    )
    cities = sensors.join(locations, "location_id").where("locality IS NOT NULL").select("sensor_id", "country_code", "locality").distinct()
    per_city = per_sensor.join(cities, "sensor_id").groupBy("model_version", "country_code", "locality", "issued_local", "day").agg(
        F.count("*").alias("sensors"), F.avg("mean").alias("mean_aqi"), F.max("worst").alias("worst")
    )
    return per_city.select(
        "model_version", "country_code", "locality", "issued_local", "day",
        F.date_add(F.to_date("issued_local"), F.col("day") - 1).alias("forecast_date"),
        "sensors", "mean_aqi", F.col("worst.predicted_aqi").alias("max_aqi"), shift_hours("issued_local", -F.col("worst.earlier")).alias("worst_local"),
    )


def episodes(indexed: DataFrame, forecasts: DataFrame, limit: int = UNHEALTHY) -> DataFrame:
    """Unbroken hours of a sensor with an AQI of ``limit`` or more, and the forecasts for them issued before they began.

    A missing hour ends an episode. Forecasts are joined by sensor and hour, so a sensor with a long history
    is spread over many tasks' rows.
    """
    high = indexed.where(F.col("aqi") >= limit).groupBy("sensor_id", "datetime_local").agg(F.max("aqi").alias("aqi"))
    # Times less an hour for each earlier row are equal within unbroken hours only.
    rank = F.row_number().over(Window.partitionBy("sensor_id").orderBy("datetime_local"))
    runs = high.withColumn("run", epoch_micros("datetime_local") - rank * F.lit(HOUR_MICROS))
    run = Window.partitionBy("sensor_id", "run")
    hours = runs.select(
        "sensor_id", F.date_trunc("hour", "datetime_local").alias("hour"), F.min("datetime_local").over(run).alias("episode_start"),
        F.max("datetime_local").over(run).alias("episode_end"), F.count("*").over(run).alias("hours"), F.max("aqi").over(run).alias("peak_aqi"),
    )
    # If the earliest forecast for an hour came too late, all did.
    issued = _usable(forecasts).groupBy("sensor_id", shift_hours("issued_local", F.col("horizon")).alias("target")).agg(
        F.min("issued_local").alias("first"), F.min(F.when(F.col("predicted_aqi") >= limit, F.col("issued_local"))).alias("warned")
    )
    within = F.col("target").between(F.col("episode_start"), F.col("episode_end"))
    joined = hours.join(issued.withColumn("hour", F.date_trunc("hour", "target")), ["sensor_id", "hour"], "left")
    return joined.groupBy("sensor_id", "episode_start", "episode_end", "hours", "peak_aqi").agg(
        F.coalesce(F.max(within & (F.col("first") < F.col("episode_start"))), F.lit(False)).alias("covered"),
        F.min(F.when(within & (F.col("warned") < F.col("episode_start")), F.col("warned"))).alias("first_warning_local"),
    )


def city_outlook(spark: SparkSession, root: str) -> DataFrame:
    """The AQI of every city for each of the next three days, as issued."""
    return outlook(*[read_landed(spark, root, name) for name in ("aqi_forecasts", "sensors", "locations")])


def pollution_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's episodes of unhealthy air, and since when forecasts warned of them."""
    return episodes(indexed_observations(spark, root), read_landed(spark, root, "aqi_forecasts"))
