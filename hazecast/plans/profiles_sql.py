"""Reference SQL (DuckDB) for the profiles of landed and derived tables."""

from hazecast import schemas
from hazecast.plans.ingest_sql import PM25_READINGS_CTE, WEATHER_HISTORY_CTE
from hazecast.plans.observations_sql import ALIGNED_CTE, BASE_FEATURES_CTE

_DOUBLE = "double"


def _columns(name: str) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schemas.LANDED[name].fields]


TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST({len(_columns(name))} AS INT) AS column_count FROM {name}"
    for name in schemas.LANDED
)


def _missing(col: str, dtype: str) -> str:
    return f"({col} IS NULL OR isnan({col}))" if dtype == _DOUBLE else f"{col} IS NULL"


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{col}' AS column_name, count(*) FILTER (WHERE {_missing(col, dtype)}) AS nulls FROM {name}"
    for name in schemas.LANDED
    for col, dtype in _columns(name)
)

DUPLICATE_ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows, "
    f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS duplicate_rows"
    for name in schemas.LANDED
)

_READING_TYPES = [("location_id", "bigint"), ("sensor_id", "bigint"), ("datetime_utc", "timestamp"),
                  ("datetime_local", "timestamp_ntz"), ("pm25", "double")]
_WEATHER_TYPES = [("location_id", "bigint"), ("datetime_local", "timestamp_ntz")] + [
    (m, "double") for m in schemas.WEATHER_MEASURES
]

COLUMN_INFO_SQL = f"WITH {PM25_READINGS_CTE},\n{WEATHER_HISTORY_CTE}\n" + "\nUNION ALL\n".join(
    [
        f"SELECT 'pm25_readings' AS table_name, CAST({i + 1} AS INT) AS position, '{c}' AS column_name, "
        f"'{t}' AS data_type, count({c}) AS non_null FROM pm25_readings"
        for i, (c, t) in enumerate(_READING_TYPES)
    ]
    + [
        f"SELECT 'weather_history', CAST({i + 1} AS INT), '{c}', '{t}', count({c}) FROM weather_history"
        for i, (c, t) in enumerate(_WEATHER_TYPES)
    ]
)

DESCRIBE_NUMERIC_SQL = f"WITH {ALIGNED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM aligned_observations"
    for c in schemas.WEATHER_MEASURES + ["pm25"]
)

FEATURE_NULL_COUNTS_SQL = f"WITH {BASE_FEATURES_CTE}\n" + "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM labelled_features"
        for c in ["sensor_id", "location_id", "datetime_local"] + schemas.WEATHER_MEASURES
        + ["datetime_utc", "pm25", "aqi", "hour", "day", "month", "year", "day_of_week", "is_weekend"]
        + [f"aqi_lag_{k}" for k in schemas.LAGS]
        + [c for n in schemas.ROLLING for c in (f"aqi_mean_{n}", f"aqi_std_{n}")]
    ]
    + [
        f"SELECT 'target_aqi_{h}', count(*) FILTER (WHERE target_aqi[{h}] IS NULL), count(*) FROM labelled_features"
        for h in range(1, schemas.HORIZONS + 1)
    ]
)

STAGE_ROW_COUNTS_SQL = f"""
WITH {BASE_FEATURES_CTE}
SELECT 'pm25_readings' AS stage, count(*) AS row_count, CAST(5 AS INT) AS column_count FROM pm25_readings
UNION ALL SELECT 'weather_history', count(*), CAST(9 AS INT) FROM weather_history
UNION ALL SELECT 'aligned_observations', count(*), CAST(12 AS INT) FROM aligned_observations
UNION ALL SELECT 'indexed_observations', count(*), CAST(13 AS INT) FROM indexed_observations
UNION ALL SELECT 'base_features', count(*), CAST(30 AS INT) FROM base_features
UNION ALL SELECT 'multi_horizon_features', count(*), CAST(102 AS INT) FROM multi_horizon_features
"""
