"""Jobs without reference SQL, checked against brute-force versions on the landed data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from hazecast.plans import features, ingest, observations
from hazecast.plans.store import read_chunks
from hazecast.sources import pages as P
from hazecast.sources.landed import read_landed
from hazecast.sources.readings import consolidate_readings
from tests.conftest import data_dir


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_chunk_rewrite_equals_full_history_and_is_idempotent(spark, scratch, dataset):
    root = data_dir(dataset)
    pages = read_landed(spark, root, "measurement_pages")
    sensors = read_landed(spark, root, "sensors")
    got = ingest.chunk_partition_rewrite(spark, root)
    want = P.pollutant_history(pages, sensors, with_chunk=True).select(*got.columns)
    _same(got, want)
    table = f"{scratch}/by_chunk"
    P.write_history(P.pollutant_history(pages, sensors, with_chunk=True), table)
    late = pages.where(F.col("landed_at") >= F.lit("2023-01-01T00:00:00Z").cast("timestamp")).select(*P.REQUEST).distinct()
    _same(P.rewrite_requests(spark, table, pages, sensors, late).select(*got.columns), want)


def test_a_chunk_whose_only_request_lost_its_results_is_emptied(spark, scratch):
    pages = read_landed(spark, data_dir("sf0.001"), "measurement_pages")
    sensors = read_landed(spark, data_dir("sf0.001"), "sensors")
    request = pages.where("size(results) > 0").select(*P.REQUEST).orderBy(*P.REQUEST).limit(1).collect()[0]
    only = pages.where((F.col("sensor_id") == request["sensor_id"]) & (F.col("chunk_start") == request["chunk_start"]))
    table = f"{scratch}/by_chunk"
    assert P.write_history(P.pollutant_history(only, sensors, with_chunk=True), table).count() > 0
    P.rewrite_requests(spark, table, only.limit(0), sensors, only.select(*P.REQUEST))
    assert read_chunks(spark, table).count() == 0


def test_one_row_per_sensor_and_hour_where_weather_repeats_an_hour(spark):
    root = data_dir("sf0.001")
    readings = consolidate_readings(read_landed(spark, root, "reading_chunks"))
    weather = observations.landed_weather(spark, root)
    # A corrected temperature, made up here, repeats every complete hour.
    repeated = weather.unionByName(weather.dropna().withColumn("temperature", F.col("temperature") + 1))
    rows = features.multi_horizon(observations.index_observations(observations.align(readings, repeated)))
    keys = ["sensor_id", "datetime_local"]
    assert rows.count() == rows.select(*keys).distinct().count() > 0
    first = weather.dropna().groupBy("location_id", "datetime_local").agg(F.min("temperature").alias("least"))
    other = rows.join(first, ["location_id", "datetime_local"]).where("temperature != least")
    # Only where a series begins can the second copy be the first with 24 rows before it.
    assert other.count() == other.select("sensor_id").distinct().count()


def test_bare_training_rows_are_those_of_the_whole_table(spark):
    root = data_dir("sf0.001")
    columns = [*features.BARE, "target_aqi"]
    bare, whole = features.training_rows(spark, root, features.BARE), features.training_rows(spark, root).select(*columns)
    assert bare.columns == columns
    assert sorted(map(tuple, bare.collect())) == sorted(map(tuple, whole.collect())) != []


def test_results_do_not_depend_on_session_time_zone(spark, scratch):
    root = data_dir("odd")
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Karachi"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            features.multi_horizon_features(spark, root).write.parquet(f"{scratch}/{zone.replace('/', '_')}")
            ingest.chunk_file_inventory(spark, root).write.parquet(f"{scratch}/inv_{zone.replace('/', '_')}")
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    _same(spark.read.parquet(f"{scratch}/UTC"), spark.read.parquet(f"{scratch}/Asia_Karachi"))
    _same(spark.read.parquet(f"{scratch}/inv_UTC"), spark.read.parquet(f"{scratch}/inv_Asia_Karachi"))


def test_results_do_not_depend_on_partition_count(spark):
    root = data_dir("odd")
    original = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = features.multi_horizon_features(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = features.multi_horizon_features(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
