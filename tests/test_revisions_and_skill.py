"""Reading revisions, locations around a coordinate and forecast skill on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from hazecast.operators.geo import nearest_to
from hazecast.plans.features import latest_features
from hazecast.schemas import WEATHER_MEASURES
from hazecast.sources.readings import revised_readings


def test_revisions_meet_the_line_landed_last(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [
        ("a.csv", 1, "2024-01-01T00:00:00Z", 5.0, day), ("a.csv", 1, "2024-01-01 00:00:00+00:00", 6.0, day + dt.timedelta(hours=1)),
        ("a_rev.csv", 1, "2024-01-01T00:00:00Z", 7.0, day + dt.timedelta(hours=3)), ("a_rev.csv", 1, "2024-01-01T00:00:00Z", 7.0, day + dt.timedelta(hours=3)),
        ("b_rev.csv", 1, "2024-01-01T00:00:00Z", float("nan"), day), ("a_rev.csv", 1, "no time", 1.0, day),
    ]
    chunks = spark.createDataFrame(rows, "source_file string, sensor_id long, datetime_utc string, pm25 double, landed_at timestamp")
    got = {(r["revision_file"], r["original_pm25"], r["revised_pm25"], r["delay_hours"]) for r in revised_readings(chunks).collect()}
    assert got == {("a_rev.csv", 6.0, 7.0, 2.0), ("b_rev.csv", None, None, None)}
    assert revised_readings(chunks).count() == 2


def test_nearest_locations_by_distance_then_id(spark):
    rows = [(3, 10.0, 20.0), (2, 10.0, 20.0), (1, 10.01, 20.0), (4, 11.0, 20.0), (5, None, 20.0)]
    places = spark.createDataFrame(rows, "location_id long, latitude double, longitude double")
    assert [r["location_id"] for r in nearest_to(places, 10.0, 20.0).collect()] == [2, 3, 1]
    assert [r["location_id"] for r in nearest_to(places, 10.0, 20.0, limit=1).collect()] == [2]


def test_latest_features_skip_incomplete_rows(spark):
    at = [dt.datetime(2024, 1, 1, h) for h in range(3)]
    columns = ["sensor_id", "datetime_local", *WEATHER_MEASURES]
    rows = [(1, at[1], *[1.0] * len(WEATHER_MEASURES)), (1, at[1], *[2.0] * len(WEATHER_MEASURES)), (1, at[2], None, *[1.0] * (len(WEATHER_MEASURES) - 1))]
    schema = "sensor_id long, datetime_local timestamp_ntz, " + ", ".join(f"{c} double" for c in WEATHER_MEASURES)
    got = latest_features(spark.createDataFrame(rows, schema), WEATHER_MEASURES).collect()
    assert [tuple(r) for r in got] == [(1, at[1], *[1.0] * len(WEATHER_MEASURES))] and list(got[0].asDict()) == columns
