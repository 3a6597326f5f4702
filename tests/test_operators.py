"""Edge cases of the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazecast.functions import with_computed
from hazecast.functions.aqi import pm25_to_aqi
from hazecast.functions.chunks import backfill_windows
from hazecast.functions.timeparse import calendar_parts, parse_instant, wall_clock
from hazecast.operators.asof import asof_nearest
from hazecast.operators.geo import haversine_m, locations_within
from hazecast.operators.windows import hourly_labels, lag_columns, rolling_columns, with_hourly_labels
from hazecast.plans import store as S
from hazecast.sources import pages as P

BASE = dt.datetime(2024, 1, 1)


def _at(minutes: int) -> dt.datetime:
    return BASE + dt.timedelta(minutes=minutes)


AQI_CASES = [
    (0.0, 0), (12.1, 51), (35.5, 101), (55.5, 151), (150.5, 201), (250.5, 301), (350.5, 401),
    (12.0, 50), (35.4, 100), (55.4, 150), (150.4, 200), (250.4, 300), (350.4, 400), (500.4, 500),
    (9.0, 38), (25.0, 78), (100.0, 174), (200.0, 250),
    (0.6, 2), (3.0, 12), (7.8, 32), (10.2, 42),
    (12.05, None), (35.45, None), (55.45, None), (150.45, None), (250.45, None), (350.45, None),
    (-0.1, None), (500.5, None), (None, None),
]


def test_aqi_bands_bounds_rounding_and_gaps(spark):
    df = spark.createDataFrame([(c,) for c, _ in AQI_CASES], "pm25 double")
    got = [r["aqi"] for r in df.select(pm25_to_aqi("pm25").alias("aqi")).collect()]
    assert got == [a for _, a in AQI_CASES]


def test_time_text_parsing(spark):
    # Made-up timestamp texts in the landed forms, plus invalid ones.
    rows = [
        ("2024-01-01T00:00:00Z", "2019-05-23T05:00:00+05:00"),
        ("2024-01-01 00:00:00+00:00", "2024-01-01T05:30:00.000+05:30"),
        ("2024-02-30T00:00:00Z", "not a time"),
        ("2024-01-01T00:00:00", None),
    ]
    df = spark.createDataFrame(rows, "u string, l string")
    out = df.select(parse_instant("u").alias("u"), wall_clock("l").alias("l")).collect()
    assert out[0]["u"] == dt.datetime(2024, 1, 1, 0, 0)
    assert out[0]["l"] == dt.datetime(2019, 5, 23, 5, 0)
    assert out[1]["u"] == dt.datetime(2024, 1, 1, 0, 0)
    assert out[1]["l"] == dt.datetime(2024, 1, 1, 5, 30)
    assert out[2]["u"] is None and out[2]["l"] is None
    assert out[3]["u"] is None and out[3]["l"] is None


def test_weekday_monday_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 6, 5),)], "t timestamp_ntz")
    r = df.select(*calendar_parts("t")).first()
    assert (r["day_of_week"], r["is_weekend"], r["hour"], r["day"], r["month"], r["year"]) == (5, 1, 5, 6, 1, 2024)


def _asof(spark, left_minutes, right):
    left = spark.createDataFrame([(1, _at(m)) for m in left_minutes], "k long, t timestamp_ntz")
    r = spark.createDataFrame([(1, _at(m), v, i) for i, (m, v) in enumerate(right)], "k long, rt timestamp_ntz, v double, i long")
    out = asof_nearest(left, r, ["k"], "t", "rt", ["v"], tolerance_seconds=30 * 60, prefer=[-F.col("i")])
    return [row["v"] for row in out.orderBy("t").collect()]


def test_asof_tie_goes_to_earlier(spark):
    assert _asof(spark, [60], [(30, 1.0), (90, 2.0)]) == [1.0]


def test_asof_inclusive_bound_reuse_and_outside(spark):
    assert _asof(spark, [0, 60, 120, 300], [(30, 1.0), (151, 2.0)]) == [1.0, 1.0, None, None]


def test_asof_nearest_missing_value_wins(spark):
    assert _asof(spark, [60], [(55, None), (70, 2.0)]) == [None]


def test_asof_equal_right_times_use_preference(spark):
    # Among readings at one time the later-listed one is preferred here (larger i first).
    assert _asof(spark, [60, 160, 260], [(50, 1.0), (50, 2.0), (160, 3.0), (160, 4.0), (270, 5.0), (270, 6.0)]) == [2.0, 4.0, 6.0]


def test_asof_sends_neither_side_to_every_task(spark):
    # Rows unpacked from short arrays look few to the optimiser, which would broadcast them.
    right = spark.range(1).select(F.lit(1).alias("k"), F.explode(F.sequence(F.lit(1), F.lit(90))).alias("rt"))
    out = asof_nearest(spark.range(50).select(F.lit(1).alias("k"), F.col("id").alias("t")), right, ["k"], "t", "rt", ["rt"])
    assert out.count() == 50
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()


def test_alignment_moves_weather_hours_once(spark):
    from hazecast.plans.observations import align
    from hazecast.schemas import WEATHER_MEASURES

    readings = spark.createDataFrame(
        [(1, 7, BASE, _at(m), float(m)) for m in (0, 0, 70)], "location_id long, sensor_id long, datetime_utc timestamp, datetime_local timestamp_ntz, pm25 double"
    )
    weather = spark.createDataFrame([(1, _at(60 * h)) for h in range(-2, 4)], "location_id long, datetime_local timestamp_ntz")
    weather = weather.select("*", *[F.lit(1.0).alias(c) for c in WEATHER_MEASURES])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # plan as for large tables
    try:
        aligned = align(readings, weather)
        plan = aligned._jdf.queryExecution().executedPlan().toString()
        assert [r["pm25"] for r in aligned.orderBy("datetime_local").collect()] == [0.0, 70.0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 2  # one for the sensors' spans


def _series(spark, hours, values):
    return spark.createDataFrame(
        [(1, BASE + dt.timedelta(hours=h), v) for h, v in zip(hours, values)], "k long, t timestamp_ntz, aqi int"
    ).withColumn("_o", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', t)"))


def test_lags_count_rows_and_labels_count_hours(spark):
    df = _series(spark, [0, 1, 3], [10, 20, 40])
    out = df.select("t", *lag_columns("aqi", ["k"], "_o", (1,)), F.array(*hourly_labels("aqi", ["k"], "_o", 2)).alias("y")).orderBy("t").collect()
    assert [r["aqi_lag_1"] for r in out] == [None, 10, 20]
    assert [r["y"][0] for r in out] == [20, None, None]
    assert [r["y"][1] for r in out] == [None, 40, None]


def test_labels_come_from_the_hours_of_following_days(spark):
    # A made-up series around 1970 with a gap of days, a repeated hour and a time on the half hour.
    minutes = [60 * h for h in (*range(-30, 5), 90, 90, 91)] + [30]
    rows = [(1, dt.datetime(1970, 1, 1) + dt.timedelta(minutes=m), m, i % 5 != 0) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v int, keep boolean").repartition("k")
    known = set(minutes)
    expected = sorted((m, [m + 60 * h if m + 60 * h in known else None for h in range(1, 101)]) for m in minutes)
    out = with_hourly_labels(df.drop("keep"), "v", ["k"], "t", 100, "y")
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r["v"], r["y"]) for r in out.collect()) == expected
    assert out.columns == ["k", "t", "v", "y"]
    kept = with_hourly_labels(df, "v", ["k"], "t", 100, "y", keep="keep").collect()
    by_value = dict(expected)
    assert sorted((r["v"], r["y"]) for r in kept) == sorted((m, by_value[m]) for _, _, m, keep in rows if keep)


def test_rolling_std_needs_full_frame_and_is_zero_when_constant(spark):
    df = spark.createDataFrame(
        [(1, i, v) for i, v in enumerate([1, 2, 4, None, 5, 5, 5])], "k long, o long, aqi int"
    )
    out = df.select("o", *rolling_columns("aqi", ["k"], "o", (3,))).orderBy("o").collect()
    stds = [None if r["aqi_std_3"] is None else round(r["aqi_std_3"], 6) for r in out]
    assert stds == [None, None, 1.527525, None, None, None, 0.0]


def test_rolling_values_of_whole_numbers_equal_those_of_plain_frames(spark):
    values = [random.Random(k).choice([None, *range(0, 501, 7)]) for k in range(60)] + [500] * 30
    df = spark.createDataFrame([(i % 2, i, v) for i, v in enumerate(values)], "k long, o long, aqi int")
    plain, sums = (df.select("o", *rolling_columns("aqi", ["k"], "o", (2, 6), whole=whole)).orderBy("o").collect() for whole in (False, True))
    assert [[v is None for v in r] for r in sums] == [[v is None for v in r] for r in plain]
    assert [v for r in sums for v in r if v is not None] == pytest.approx([v for r in plain for v in r if v is not None], rel=1e-12)
    assert sums[-1]["aqi_std_6"] == 0.0


def test_matched_times_and_index_are_computed_once_for_all_filters(spark):
    from hazecast.plans.observations import index_observations

    df = spark.createDataFrame([(1, "a"), (2, None)], "k long, v string")
    found = with_computed(df, h=F.sha2("v", 256)).where("h IS NOT NULL AND h != 'x' AND length(h) > 3")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("sha2(") == 1
    assert [r["k"] for r in found.collect()] == [1]
    assert with_computed(df, h=F.sha2("v", 256)).count() == 2
    left = spark.createDataFrame([(1, _at(0)), (1, _at(60))], "k long, t timestamp_ntz")
    right = spark.createDataFrame([(1, _at(5), 12.0), (1, _at(58), 12.05)], "k long, r timestamp_ntz, pm25 double")
    indexed = index_observations(asof_nearest(left, right, ["k"], "t", "r", ["pm25"]))
    assert indexed._jdf.queryExecution().optimizedPlan().toString().count("rint(") == 7  # one for each band
    assert [(r["t"], r["aqi"]) for r in indexed.collect()] == [(_at(0), 50)]


def test_training_rows_need_every_label(spark):
    from hazecast.plans.features import _all_labelled

    df = spark.createDataFrame([(1, [0, 500]), (2, [3, None]), (3, [None, None])], "k long, target_aqi array<int>")
    assert [r["k"] for r in df.where(_all_labelled()).collect()] == [1]


def test_complete_rows_drop_nulls_nan_and_null_labels(spark):
    from hazecast.plans.features import complete_rows

    df = spark.createDataFrame(
        [(1, 1.0, [1, 2]), (2, None, [1, 2]), (3, float("nan"), [1, 2]), (4, 1.0, [1, None])],
        "k long, v double, target_aqi array<int>",
    )
    assert [r["k"] for r in complete_rows(df, ("target_aqi",)).collect()] == [1]


def test_backfill_chunks(spark):
    schema = "sensor_id long, location_id long, parameter string, units string, datetime_first timestamp, datetime_last timestamp"
    rows = [
        (1, 1, "pm25", "µg/m³", dt.datetime(2019, 5, 23), dt.datetime(2025, 3, 3, 12)),
        (2, 1, "pm25", "µg/m³", dt.datetime(2021, 1, 31), dt.datetime(2021, 4, 2)),
        (3, 1, "pm25", "µg/m³", None, None),
    ]
    out = backfill_windows(spark.createDataFrame(rows, schema)).orderBy("sensor_id", "chunk_no").collect()
    first = [r for r in out if r["sensor_id"] == 1]
    assert len(first) == 70
    assert first[-1]["chunk_start"] == dt.date(2025, 2, 23) and first[-1]["chunk_end"] == dt.date(2025, 3, 4)
    second = [r["chunk_start"] for r in out if r["sensor_id"] == 2]
    assert second[:3] == [dt.date(2021, 1, 31), dt.date(2021, 2, 28), dt.date(2021, 3, 28)]
    assert all(r["sensor_id"] != 3 for r in out)
    assert first[0]["label"] == "2019_05"


def _page(n, start_hour=0):
    return [(float(i), {"datetimeFrom": {"utc": f"2024-01-{1 + (start_hour + i) // 24:02d}T{(start_hour + i) % 24:02d}:00:00Z",
                                         "local": "2024-01-01T05:00:00+05:00"}}) for i in range(n)]


def test_page_assembly_stops_after_short_page(spark):
    from hazecast import schemas

    landed = dt.datetime(2024, 2, 1)
    rows = [
        (7, dt.date(2024, 1, 1), 1, _page(1000), landed),
        (7, dt.date(2024, 1, 1), 2, _page(3), landed),
        (7, dt.date(2024, 1, 1), 3, _page(1000), landed),
    ]
    pages = spark.createDataFrame(rows, schemas.MEASUREMENT_PAGES)
    r = P.page_assembly(pages).first()
    assert (r["pages_landed"], r["pages_used"], r["results"]) == (3, 2, 1003)


def test_haversine_and_neighbours(spark):
    rows = [(1, 24.8607, 67.0011), (2, 24.8607, 67.0011), (3, 24.9607, 67.0011), (4, 30.0, 67.0), (5, None, 67.0)]
    locs = spark.createDataFrame(rows, "location_id long, latitude double, longitude double")
    got = {(r["location_id"], r["neighbor_id"]): r["rank"] for r in locations_within(locs).collect()}
    assert got == {(1, 2): 1, (1, 3): 2, (2, 1): 1, (2, 3): 2, (3, 1): 1, (3, 2): 2}
    d = spark.range(1).select(haversine_m(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d")).first()["d"]
    assert d == pytest.approx(111_195.08, rel=1e-6)


def test_nearby_locations_in_a_dense_city_equal_brute_force(spark):
    # Made-up places: a crowded block, a thin suburb and many sensors at one address.
    rng = random.Random(4)
    spots = [(24.86 + rng.random() / 400, 67.0 + rng.random() / 400) for _ in range(500)]
    spots += [(24.7 + rng.random() / 3, 66.9 + rng.random() / 3) for _ in range(60)] + [(24.9, 67.05)] * 40 + [(None, 67.0)]
    places = spark.createDataFrame([(k, *spot) for k, spot in enumerate(spots)], "location_id long, latitude double, longitude double")
    other = places.select(F.col("location_id").alias("neighbor_id"), F.col("latitude").alias("b"), F.col("longitude").alias("c"))
    dist = haversine_m(F.col("latitude"), F.col("longitude"), F.col("b"), F.col("c"))
    near = places.crossJoin(other).where("location_id != neighbor_id").select("location_id", "neighbor_id", dist.alias("distance_m"))
    rank = F.row_number().over(Window.partitionBy("location_id").orderBy("distance_m", "neighbor_id"))
    want = near.where("distance_m <= 9000").withColumn("rank", rank).where("rank <= 7").drop("distance_m")
    for dense in (20, 10_000):
        got = locations_within(places, 9000.0, 7, dense=dense).drop("distance_m")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_feature_table_upsert_replaces_keys(spark, scratch):
    table = S.feature_table(spark, scratch, "t", 1, ["k"], "k")
    table.insert(spark.createDataFrame([("k1", "a"), ("k2", "b")], "k string, v string"))
    table.insert(spark.createDataFrame([("k2", "c"), ("k3", "d")], "k string, v string"))
    assert sorted(map(tuple, table.read().collect())) == [("k1", "a"), ("k2", "c"), ("k3", "d")]
    table.insert(spark.createDataFrame([("k2", "c"), ("k3", "d")], "k string, v string"))
    assert sorted(map(tuple, table.read().collect())) == [("k1", "a"), ("k2", "c"), ("k3", "d")]
    with pytest.raises(S.DuplicateKeyError):
        table.insert(spark.createDataFrame([("k9", "x"), ("k9", "y")], "k string, v string"))
    other = S.feature_table(spark, scratch, "t", 2, ["k"], "k")
    with pytest.raises(FileNotFoundError):
        other.read()
    assert sorted(map(tuple, S.feature_table(spark, scratch, "t", 1, ["k"], "k").read().collect()))[0] == ("k1", "a")


def test_schema_types_are_declared():
    from hazecast import schemas

    assert isinstance(schemas.READING_CHUNKS["datetime_utc"].dataType, T.StringType)
    assert len(schemas.VIEW_FEATURES) == 26


def test_spread_and_select_labels(spark):
    from hazecast.plans.features import select_by_prefix, spread_labels

    df = spark.createDataFrame([(1, 5, [1, 2, 3])], "k long, target_aqi_x int, target_aqi array<int>")
    wide = spread_labels(df, horizons=3)
    assert wide.columns == ["k", "target_aqi_x", "target_aqi_1", "target_aqi_2", "target_aqi_3"]
    assert select_by_prefix(wide).columns == ["target_aqi_1", "target_aqi_2", "target_aqi_3"]


def test_feature_table_replace_groups_deletes_and_keeps_others(spark, scratch):
    table = S.feature_table(spark, scratch, "g", 1, ["g", "k"], "k")
    table.insert(spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (2, "a", 3.0), (3, "a", 4.0)], "g long, k string, v double"))
    table.replace_groups(spark.createDataFrame([(1,), (3,)], "g long"), spark.createDataFrame([(1, "c", 9.0)], "g long, k string, v double"))
    assert sorted(map(tuple, table.read().collect())) == [(1, "c", 9.0), (2, "a", 3.0)]
    empty = spark.createDataFrame([], "g long, k string, v double")
    table.replace_groups(spark.createDataFrame([(1,)], "g long"), empty)
    assert sorted(map(tuple, table.read().collect())) == [(2, "a", 3.0)]


def test_csv_files_are_matched_by_column_name(spark, scratch):
    from hazecast.sources.landed import read_csv, read_csv_folder, write_csv

    a = spark.createDataFrame([("2024-01-01T00:00:00Z", 1.5)], "datetime_utc string, pm25 double")
    write_csv(a, f"{scratch}/in/plain")
    write_csv(a.select(F.lit("x").alias("more"), F.lit(2.5).alias("pm25"), "datetime_utc"), f"{scratch}/in/turned round [1]")
    write_csv(a.select(F.lit("kept").alias("note")), f"{scratch}/in/others")
    assert read_csv(spark, f"{scratch}/in/plain", "datetime_utc string, pm25 double").first()["pm25"] == 1.5
    got = read_csv_folder(spark, f"{scratch}/in", ["pm25", "datetime_utc", "absent"])
    want = [(None, None, None), ("1.5", "2024-01-01T00:00:00Z", None), ("2.5", "2024-01-01T00:00:00Z", None)]
    assert sorted((tuple(r)[:3] for r in got.collect()), key=str) == sorted(want, key=str)
    assert got.where("source_file NOT LIKE '%.csv'").count() == 0


def test_a_csv_folder_is_merged_once_and_bad_times_are_set_aside(spark, scratch):
    from hazecast.plans.ingest import consolidate_csv_folder
    from hazecast.plans.store import current_table

    # Made-up files: reversed columns, repeats across files, a second text form, a local pattern and times that are none.
    files = {
        "a.csv": "sensor_id,datetime_utc,datetime_local,pm25\n1,2024-01-01T00:00:00Z,2024-01-01T05:00:00+05:00,7.5\n1,soon,,1\n",
        "b_rev.csv": "pm25,datetime_local,datetime_utc,sensor_id\n7.5,2024-01-01T05:00:00+05:00,2024-01-01T00:00:00Z,1\n,01/02/2024 05:30,2024-01-01 00:00:00+00:00,1\n3,never,,2\n",
        "empty.csv": "",
    }
    os.makedirs(f"{scratch}/in")
    for name, text in files.items():
        with open(f"{scratch}/in/{name}", "w") as out:
            out.write(text)
    for _ in range(2):
        got = consolidate_csv_folder(spark, f"{scratch}/in", f"{scratch}/out", ("MM/dd/yyyy HH:mm",))
    rows = {(r["sensor_id"], r["datetime_local"], r["pm25"]) for r in got.collect()}
    assert rows == {(1, dt.datetime(2024, 1, 1, 5), 7.5), (1, dt.datetime(2024, 1, 2, 5, 30), None)} and got.count() == 2
    assert got.where("datetime_utc = TIMESTAMP'2024-01-01T00:00:00Z'").count() == 2
    aside = current_table(spark, f"{scratch}/out/quarantine")
    assert {(r["datetime_utc"], r["datetime_local"]) for r in aside.collect()} == {("soon", None), (None, "never")}


def test_a_replaced_chunk_is_seen_whole_or_not_at_all(spark, scratch, monkeypatch):
    from hazecast.plans import store

    def rows(*found):
        return spark.createDataFrame(found, "chunk string, v int")

    store.replace_chunks(rows(("a", 1), ("a", 2), ("b", 3)), scratch, "chunk")
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "commit_entry", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            store.replace_chunks(rows(("a", 9)), scratch, "chunk", ["b"])
    assert sorted(map(tuple, store.read_chunks(spark, scratch).collect())) == [("a", 1), ("a", 2), ("b", 3)]
    store.replace_chunks(rows(("a", 9)), scratch, "chunk", ["b"])
    assert list(map(tuple, store.read_chunks(spark, scratch).collect())) == [("a", 9)]
    assert store.read_chunks(spark, scratch, ["b"]).count() == 0


def test_mixed_timestamp_formats(spark):
    from hazecast.functions.timeparse import parse_mixed_timestamp

    df = spark.createDataFrame([("2024-01-01T05:00:00",), ("01/02/2024 05:00",), ("nonsense",)], "s string")
    out = [r[0] for r in df.select(parse_mixed_timestamp("s", ["MM/dd/yyyy HH:mm"])).collect()]
    assert out == [dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 2, 5), None]


def test_global_positions_match_a_single_window(spark):
    from pyspark.sql import Window

    from hazecast.operators.windows import global_positions

    df = spark.range(0, 200_000).select(((F.col("id") * 7919) % 200_000).alias("t"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    got = global_positions(df, "t", partitions=7)
    want = df.select("t", "v", (F.row_number().over(Window.orderBy("t")) - 1).cast("long").alias("position"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
