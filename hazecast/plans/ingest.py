"""Jobs that turn landed files into consolidated tables, and checks on the landings.

Each job takes the folder of landed tables. Jobs that publish a table write it
below the session's shared folder (see :mod:`hazecast.session`) and return the
stored table, so later steps read it instead of recomputing its lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.aqi import pm25_to_aqi
from hazecast.functions.chunks import backfill_windows as chunk_windows
from hazecast.functions.timeparse import parse_instant, parse_mixed_timestamp, text_form, utc_midnight, wall_clock
from hazecast.operators.geo import locations_within as nearby_locations, nearest_to
from hazecast.plans.store import current_table, replace_table
from hazecast.session import published_folder, run_folder
from hazecast.sources import pages as P
from hazecast.sources.landed import read_csv_folder, read_landed
from hazecast.sources.readings import consolidate_readings, quarantined_lines, readings_in_window, revised_readings
from hazecast.sources.weather import invalid_payloads, weather_history as unzip_weather, weather_in_window

HOUR_MICROS = 3_600_000_000


# PM2.5 chunk files -----------------------------------------------------------------------------


def publish_readings(spark: SparkSession, chunks: DataFrame, folder: str) -> DataFrame:
    """Replace the consolidated readings and the quarantined lines at ``folder``; return the stored readings."""
    replace_table(quarantined_lines(chunks), f"{folder}/quarantine", ["source_file", "datetime_utc"])
    return replace_table(consolidate_readings(chunks), f"{folder}/readings", ["sensor_id", "datetime_utc"])


def pm25_readings(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated PM2.5 readings: one row per distinct landed line, times parsed."""
    return publish_readings(spark, read_landed(spark, root, "reading_chunks"), published_folder(spark, root, "pm25_readings"))


def consolidate_csv_folder(spark: SparkSession, folder: str, target: str, formats: tuple[str, ...] = ()) -> DataFrame:
    """Merge a folder of reading files (CSV, columns in any order) into one CSV data set ordered by UTC time.

    Lines equal in all columns are kept once, times compared as text. Then each time is parsed in
    its own form: ISO, or for local times one of the patterns in ``formats``. Empty values are null. Lines with
    other time text go to a quarantine. Both tables replace the former ones at ``target``; returns the data set.
    """
    lines = read_csv_folder(spark, folder, ["sensor_id", "datetime_utc", "datetime_local", "pm25"]).drop("source_file")
    lines = lines.withColumn("pm25", F.nanvl(F.col("pm25").try_cast("double"), F.lit(None).cast("double")))
    lines = lines.withColumn("sensor_id", F.col("sensor_id").try_cast("long")).distinct()
    timed = lines.withColumn("utc", parse_instant("datetime_utc")).withColumn(
        "local", F.coalesce(wall_clock("datetime_local"), *[parse_mixed_timestamp("datetime_local", [f]) for f in formats])
    )
    bad = (F.col("datetime_utc").isNotNull() & F.col("utc").isNull()) | (F.col("datetime_local").isNotNull() & F.col("local").isNull())
    replace_table(timed.where(bad).drop("utc", "local"), f"{target}/quarantine", ["sensor_id", "datetime_utc"], "csv")
    good = timed.where(~bad).select("sensor_id", F.col("utc").alias("datetime_utc"), F.col("local").alias("datetime_local"), "pm25")
    return replace_table(good, f"{target}/readings", ["datetime_utc", "sensor_id"], "csv")


def chunk_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per landed chunk file: lines, repeats, time span, landing span and spill past its chunk."""
    chunks = read_landed(spark, root, "reading_chunks")
    label = F.regexp_extract("source_file", r"_(\d{4}_\d{2})(_rev)?\.csv$", 1)
    per_line = chunks.groupBy(*chunks.columns).count()
    lines = per_line.select(
        "source_file",
        "sensor_id",
        "location_id",
        "count",
        "landed_at",
        parse_instant("datetime_utc").alias("utc"),
        F.when(label != "", label).alias("label"),
    )
    chunk_end = utc_midnight(
        F.add_months(F.make_date(F.substring("label", 1, 4).cast("int"), F.substring("label", 6, 2).cast("int"), F.lit(23)), 1)
    )
    return lines.groupBy("source_file").agg(
        F.first("sensor_id", ignorenulls=True).alias("sensor_id"),
        F.first("location_id", ignorenulls=True).alias("location_id"),
        F.sum("count").cast("long").alias("lines"),
        (F.sum("count") - F.count(F.lit(1))).cast("long").alias("repeated_lines"),
        F.min("utc").alias("first_utc"),
        F.max("utc").alias("last_utc"),
        F.min("landed_at").alias("landed_first"),
        F.max("landed_at").alias("landed_last"),
        F.first("label", ignorenulls=True).alias("label"),
        F.coalesce(F.sum(F.when(F.col("utc") >= chunk_end, F.col("count"))), F.lit(0)).cast("long").alias("spill_lines"),
    )


def time_text_forms(spark: SparkSession, root: str) -> DataFrame:
    """Text forms of the landed reading times (digits as '9'), with rows and files."""
    chunks = read_landed(spark, root, "reading_chunks")
    forms = chunks.select(
        "source_file",
        F.explode(
            F.array(
                F.struct(F.lit("datetime_utc").alias("column_name"), text_form("datetime_utc").alias("form")),
                F.struct(F.lit("datetime_local").alias("column_name"), text_form("datetime_local").alias("form")),
            )
        ).alias("f"),
    ).select("source_file", "f.column_name", "f.form")
    return forms.groupBy("column_name", "form").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files")
    )


def reading_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: rows, repeated timestamps and timestamps with conflicting values."""
    readings = consolidate_readings(read_landed(spark, root, "reading_chunks"))
    per_time = readings.groupBy("sensor_id", "datetime_utc").agg(
        F.count(F.lit(1)).alias("n"),
        (F.countDistinct("pm25") + F.max(F.col("pm25").isNull().cast("int"))).alias("values"),
    )
    return per_time.groupBy("sensor_id").agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("duplicate_keys"),
        F.count_if(F.col("values") > 1).cast("long").alias("conflicting_keys"),
    )


def reading_time_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: rows and the first and last UTC and local reading times."""
    readings = consolidate_readings(read_landed(spark, root, "reading_chunks"))
    return readings.groupBy("sensor_id").agg(
        F.first("location_id", ignorenulls=True).alias("location_id"),
        F.count(F.lit(1)).alias("rows"),
        F.min("datetime_utc").alias("first_utc"),
        F.max("datetime_utc").alias("last_utc"),
        F.min("datetime_local").alias("first_local"),
        F.max("datetime_local").alias("last_local"),
    )


def reading_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Every consolidated reading with its AQI (null outside the bands)."""
    readings = consolidate_readings(read_landed(spark, root, "reading_chunks"))
    return readings.select("sensor_id", "datetime_utc", "datetime_local", "pm25", pm25_to_aqi("pm25").alias("aqi"))


def sensor_reading_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Original and revised values of every revised reading, and how much later the revision landed."""
    return revised_readings(read_landed(spark, root, "reading_chunks"))


def sensor_window_scan(
    spark: SparkSession,
    root: str,
    location_id: int = 2178,
    utc_from: str = "2021-01-01T00:00:00Z",
    utc_to: str = "2021-04-01T00:00:00Z",
) -> DataFrame:
    """Published readings of one location in a UTC range; the filters reach the Parquet scan.

    The readings are sorted by sensor and time, so a scan skips what lies outside. They are published first if they never were.
    """
    stored = current_table(spark, published_folder(spark, root, "pm25_readings") + "/readings") or pm25_readings(spark, root)
    return readings_in_window(stored, location_id, utc_from, utc_to)


# Weather payloads ------------------------------------------------------------------------------


def publish_weather(spark: SparkSession, payloads: DataFrame, folder: str) -> DataFrame:
    """Replace the weather table and the quarantined payloads at ``folder``; return the stored weather."""
    replace_table(invalid_payloads(payloads), f"{folder}/quarantine", ["location_id"])
    return replace_table(unzip_weather(payloads), f"{folder}/weather", ["location_id", "datetime_local"])


def weather_history(spark: SparkSession, root: str) -> DataFrame:
    """Hourly weather per location from all valid payloads, deduplicated."""
    return publish_weather(spark, read_landed(spark, root, "weather_payloads"), published_folder(spark, root, "weather_history"))


def weather_payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Landed weather payloads that cannot be unzipped, with their reason."""
    return invalid_payloads(read_landed(spark, root, "weather_payloads"))


def weather_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per location: rows, repeated hours and hours carried by two or more rows."""
    weather = unzip_weather(read_landed(spark, root, "weather_payloads"))
    per_hour = weather.groupBy("location_id", "datetime_local").agg(F.count(F.lit(1)).alias("n"))
    return per_hour.groupBy("location_id").agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("duplicate_keys"),
        F.count_if(F.col("n") > 1).cast("long").alias("conflicting_hours"),
    )


def weather_time_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per location: rows, distinct hours, first and last hour and missing whole hours."""
    from hazecast.functions.timeparse import epoch_micros

    weather = unzip_weather(read_landed(spark, root, "weather_payloads"))
    per_hour = weather.groupBy("location_id", "datetime_local").agg(F.count(F.lit(1)).alias("n"))
    span = per_hour.groupBy("location_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("hours"),
        F.min("datetime_local").alias("first_local"),
        F.max("datetime_local").alias("last_local"),
    )
    grid = per_hour.join(span.select("location_id", "first_local"), "location_id").where(
        F.pmod(epoch_micros("datetime_local") - epoch_micros("first_local"), F.lit(HOUR_MICROS)) == 0
    )
    on_grid = grid.groupBy("location_id").agg(F.count(F.lit(1)).alias("_on_grid"))
    whole = F.floor((epoch_micros("last_local") - epoch_micros("first_local")) / F.lit(HOUR_MICROS)) + 1
    return span.join(on_grid, "location_id", "left").select(
        "location_id",
        "rows",
        "hours",
        "first_local",
        "last_local",
        (whole - F.coalesce("_on_grid", F.lit(0))).cast("long").alias("missing_hours"),
    )


def weather_window_scan(
    spark: SparkSession, root: str, location_id: int = 2178, first_date: str = "2022-11-01", last_date: str = "2022-11-30"
) -> DataFrame:
    """Published weather of one place on a range of local dates, both included; published first if it never was."""
    stored = current_table(spark, published_folder(spark, root, "weather_history") + "/weather") or weather_history(spark, root)
    return weather_in_window(stored, location_id, first_date, last_date)


# Measurement pages -----------------------------------------------------------------------------


def measurement_page_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Per landed request: pages landed, pages used and results on used pages."""
    return P.page_assembly(read_landed(spark, root, "measurement_pages"))


def publish_history(spark: SparkSession, pages: DataFrame, sensors: DataFrame, folder: str) -> DataFrame:
    """Replace the landed chunks of the history at ``folder`` and the one table made from all chunks; return the latter."""
    chunks = P.write_history(P.pollutant_history(pages, sensors, with_chunk=True), f"{folder}/by_chunk")
    replace_table(P.quarantined_results(pages), f"{folder}/quarantine", P.REQUEST)
    return replace_table(chunks.select(*P.HISTORY_COLUMNS).distinct(), f"{folder}/readings", ["sensor_id", "datetime_utc"])


def pollutant_history(spark: SparkSession, root: str) -> DataFrame:
    """Timed readings of every sensor from the used pages of its requests."""
    pages, sensors = read_landed(spark, root, "measurement_pages"), read_landed(spark, root, "sensors")
    return publish_history(spark, pages, sensors, published_folder(spark, root, "pollutant_history"))


def chunk_partition_rewrite(spark: SparkSession, root: str, cutoff_utc: str = "2023-01-01T00:00:00Z") -> DataFrame:
    """Backfill up to a cutoff, then reprocess only the requests that got later pages.

    The first run writes the history of pages landed before the cutoff, per
    chunk. The second run recomputes, from all their pages, the requests with a
    page landed at or after the cutoff and replaces just those requests' rows.
    """
    pages = read_landed(spark, root, "measurement_pages")
    sensors = read_landed(spark, root, "sensors")
    table = run_folder(spark, "chunk_partition_rewrite")
    cutoff = F.lit(cutoff_utc).cast("timestamp")
    P.write_history(P.pollutant_history(pages.where(F.col("landed_at") < cutoff), sensors, with_chunk=True), table)
    late = pages.where(F.col("landed_at") >= cutoff).select(*P.REQUEST).distinct()
    stored = P.rewrite_requests(spark, table, pages, sensors, late)
    return stored.select("sensor_id", "chunk_start", "parameter", "datetime_utc", "datetime_local", "value")


# Sensors and locations -------------------------------------------------------------------------


def backfill_windows(spark: SparkSession, root: str) -> DataFrame:
    """Month-long backfill request chunks of every sensor's reported period."""
    return chunk_windows(read_landed(spark, root, "sensors"))


def location_sensors(spark: SparkSession, root: str) -> DataFrame:
    """The sensors of each listed location, with the location's name as landed."""
    locations = read_landed(spark, root, "locations").select("location_id", "name")
    sensors = read_landed(spark, root, "sensors")
    return sensors.join(locations, "location_id").select("location_id", "sensor_id", "parameter", "units", "name")


def locations_within(spark: SparkSession, root: str) -> DataFrame:
    """Up to 20 nearest other locations within 25 km of each location."""
    return nearby_locations(read_landed(spark, root, "locations"))


def location_backfill_plan(spark: SparkSession, root: str, latitude: float = 24.8607, longitude: float = 67.0011) -> DataFrame:
    """What to request for a PM2.5 backfill around a coordinate: the chunks of the sensors of its 20 nearest locations."""
    near = nearest_to(read_landed(spark, root, "locations"), latitude, longitude)
    sensors = read_landed(spark, root, "sensors").where("parameter = 'pm25'").join(F.broadcast(near), "location_id")
    chunks = chunk_windows(sensors).join(sensors.select("sensor_id", "location_id", "distance_m"), "sensor_id")
    return chunks.select(
        "location_id", "distance_m", "sensor_id", "chunk_no", "chunk_start", "chunk_end", "from_utc", "to_utc", "label"
    )
