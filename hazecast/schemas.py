"""Declared schemas of the landed tables and of the tables the jobs produce.

Landed data is always read with these schemas, never inferred, so that a file
with reordered or missing columns is aligned by name (or fails) instead of
silently shifting values between columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("provider", T.StringType()),
        T.StructField("is_mobile", T.BooleanType()),
    ]
)

SENSORS = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("datetime_first", T.TimestampType()),
        T.StructField("datetime_last", T.TimestampType()),
    ]
)

READING_CHUNKS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("datetime_utc", T.StringType()),
        T.StructField("datetime_local", T.StringType()),
        T.StructField("pm25", T.DoubleType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

MEASUREMENT = T.StructType(
    [
        T.StructField("value", T.DoubleType()),
        T.StructField(
            "period",
            T.StructType(
                [
                    T.StructField(
                        "datetimeFrom",
                        T.StructType(
                            [
                                T.StructField("utc", T.StringType()),
                                T.StructField("local", T.StringType()),
                            ]
                        ),
                    )
                ]
            ),
        ),
    ]
)

MEASUREMENT_PAGES = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("chunk_start", T.DateType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("results", T.ArrayType(MEASUREMENT)),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Hourly weather variables as landed, in payload order, with the column names
# they get in the weather table.
WEATHER_VARIABLES = [
    ("temperature_2m", "temperature"),
    ("relative_humidity_2m", "humidity"),
    ("surface_pressure", "pressure"),
    ("wind_speed_10m", "wind_speed"),
    ("wind_direction_10m", "wind_direction"),
    ("precipitation", "precipitation"),
    ("cloud_cover", "cloud_cover"),
]
WEATHER_MEASURES = [name for _, name in WEATHER_VARIABLES]

WEATHER_PAYLOADS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField(
            "hourly",
            T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType()))]
                + [T.StructField(src, T.ArrayType(T.DoubleType())) for src, _ in WEATHER_VARIABLES]
            ),
        ),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

AQI_FORECASTS = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("issued_local", T.TimestampNTZType()),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("predicted_aqi", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("issued_at", T.TimestampType()),
    ]
)

LANDED = {
    "locations": LOCATIONS,
    "sensors": SENSORS,
    "reading_chunks": READING_CHUNKS,
    "measurement_pages": MEASUREMENT_PAGES,
    "weather_payloads": WEATHER_PAYLOADS,
    "aqi_forecasts": AQI_FORECASTS,
}

# Number of hourly labels of the training table, and the lags and rolling
# window sizes of its features.
HORIZONS = 72
LAGS = (1, 3, 6, 12, 24)
ROLLING = (6, 12, 24)

# The 26 model features of the training view, in view order.
VIEW_FEATURES = (
    WEATHER_MEASURES
    + ["pm25", "aqi", "hour", "day", "month", "year", "day_of_week", "is_weekend"]
    + [f"aqi_lag_{k}" for k in LAGS]
    + [c for n in ROLLING for c in (f"aqi_mean_{n}", f"aqi_std_{n}")]
)
