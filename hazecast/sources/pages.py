"""Landed measurement-API pages to a timed readings history.

A request is one sensor and one backfill chunk, fetched page by page with up to
1000 results per page. Pagination stops at the first empty page or after the
first short page, so a stale page that landed after a short one never counts.
When the same page of a request landed more than once with different contents,
the last landing counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.functions.timeparse import parse_instant, wall_clock
from hazecast.plans.store import read_chunks, replace_chunks

PAGE_SIZE = 1000
REQUEST = ["sensor_id", "chunk_start"]
HISTORY_COLUMNS = ["sensor_id", "parameter", "datetime_utc", "datetime_local", "value"]


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per request and page number: the contents that landed last."""
    latest = pages.groupBy(*REQUEST, "page").agg(
        F.max(F.struct("landed_at", "results")).alias("_last"),
    )
    return latest.select(
        *REQUEST,
        "page",
        F.col("_last.landed_at").alias("landed_at"),
        F.coalesce(F.col("_last.results"), F.array()).alias("results"),
    )


def used_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Latest pages with ``used``: pages 1..p-1 all exist and all are full.

    The window runs over the pages of one request, which are few (a month of
    one sensor), so no task ever holds more than one request's pages.
    """
    latest = latest_pages(pages).withColumn("n_results", F.size("results"))
    before = Window.partitionBy(*REQUEST).orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    full_before = F.coalesce(
        F.sum(F.when((F.col("page") >= 1) & (F.col("n_results") == page_size), 1).otherwise(0)).over(before),
        F.lit(0),
    )
    return latest.withColumn("used", (F.col("page") >= 1) & (full_before == F.col("page") - 1))


def page_assembly(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per request: pages landed, used pages holding results, and their result count."""
    flagged = used_pages(pages, page_size)
    return flagged.groupBy(*REQUEST).agg(
        F.count("*").cast("int").alias("pages_landed"),
        F.count(F.when(F.col("used") & (F.col("n_results") > 0), 1)).cast("int").alias("pages_used"),
        F.coalesce(F.sum(F.when(F.col("used"), F.col("n_results"))), F.lit(0)).cast("long").alias("results"),
    )


def page_results(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The results of used pages, one row each, with parsed period-start times.

    Columns: sensor_id, chunk_start, datetime_utc, datetime_local, value, and
    ``valid`` (false when the period, its UTC or local text is missing or not a
    valid time).
    """
    flagged = used_pages(pages, page_size).where("used")
    rows = flagged.select(*REQUEST, F.explode("results").alias("r"))
    utc_text = F.col("r.period.datetimeFrom.utc")
    local_text = F.col("r.period.datetimeFrom.local")
    out = rows.select(
        *REQUEST,
        parse_instant(utc_text).alias("datetime_utc"),
        wall_clock(local_text).alias("datetime_local"),
        F.nanvl(F.col("r.value"), F.lit(None).cast("double")).alias("value"),
        utc_text.alias("utc_text"),
        local_text.alias("local_text"),
    )
    return out.withColumn(
        "valid", F.col("datetime_utc").isNotNull() & F.col("datetime_local").isNotNull()
    )


def pollutant_history(pages: DataFrame, sensors: DataFrame, with_chunk: bool = False) -> DataFrame:
    """Deduplicated timed readings of every sensor from its used pages.

    ``parameter`` comes from the sensors table (null when the sensor is not
    listed). Rows equal in all columns are kept once, so repeated landings of a
    request collapse; two values for one sensor and time both stay. With
    ``with_chunk`` the request's chunk_start is kept as the first partition key.
    """
    results = page_results(pages).where("valid")
    keep = (["chunk_start"] if with_chunk else []) + HISTORY_COLUMNS
    joined = results.join(sensors.select("sensor_id", "parameter"), "sensor_id", "left")
    return joined.select(*keep).dropDuplicates(keep)


def quarantined_results(pages: DataFrame) -> DataFrame:
    """Results of used pages without a valid period-start time, as landed."""
    return page_results(pages).where(~F.col("valid")).select(
        *REQUEST, "utc_text", "local_text", "value"
    )


def write_history(history: DataFrame, path: str) -> DataFrame:
    """Write a history with its chunks and return the stored one; a rerun replaces only its own chunks."""
    return replace_chunks(history.sortWithinPartitions("chunk_start", "sensor_id", "datetime_utc"), path, "chunk_start")


def rewrite_requests(spark: SparkSession, path: str, pages: DataFrame, sensors: DataFrame, requests: DataFrame) -> DataFrame:
    """Recompute the given requests from all their pages, replace their rows and return the stored history.

    Only the chunks that hold a reprocessed request are read and written again; the
    rows of other requests in them are carried over. A stop at any point leaves the history
    either as it was or complete, and running the same requests again gives the same rows.
    """
    requests = requests.select(*REQUEST).distinct()
    fresh = pollutant_history(pages.join(requests, REQUEST, "left_semi"), sensors, with_chunk=True)
    # The chunk starts touched are bounded by the months of the history.
    touched = [r[0] for r in requests.select("chunk_start").distinct().collect()]
    stored = read_chunks(spark, path, touched)
    if stored is not None:
        fresh = stored.join(requests, REQUEST, "left_anti").select(*fresh.columns).unionByName(fresh)
    return replace_chunks(fresh.sortWithinPartitions("chunk_start", "sensor_id", "datetime_utc"), path, "chunk_start", touched)
