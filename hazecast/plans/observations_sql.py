"""Reference SQL (DuckDB) for aligned and indexed observations and the feature tables."""

from hazecast.plans.ingest_sql import AQI_CASE, PM25_READINGS_CTE, WEATHER_HISTORY_CTE

_MEASURES = "temperature, humidity, pressure, wind_speed, wind_direction, precipitation, cloud_cover"
_NULLS = " + ".join(f"CAST({m} IS NULL AS INT)" for m in _MEASURES.split(", "))

ALIGNED_CTE = f"""{PM25_READINGS_CTE},
{WEATHER_HISTORY_CTE},
timed AS (SELECT * FROM pm25_readings WHERE datetime_local IS NOT NULL),
spans AS (
  SELECT sensor_id, location_id, min(datetime_local) - INTERVAL 30 MINUTE AS f,
         max(datetime_local) + INTERVAL 30 MINUTE AS t
  FROM timed GROUP BY ALL
),
series_hours AS (
  SELECT s.sensor_id, w.* FROM spans s JOIN weather_history w
    ON w.location_id = s.location_id AND w.datetime_local BETWEEN s.f AND s.t
),
candidates AS (
  SELECT h.*, r.datetime_utc AS r_utc, r.pm25 AS r_pm25,
         abs(epoch_us(r.datetime_local) - epoch_us(h.datetime_local)) AS dist,
         r.datetime_local > h.datetime_local AS after
  FROM series_hours h LEFT JOIN timed r ON r.sensor_id = h.sensor_id
   AND r.datetime_local BETWEEN h.datetime_local - INTERVAL 30 MINUTE AND h.datetime_local + INTERVAL 30 MINUTE
),
ranked_candidates AS (
  SELECT *, row_number() OVER (
    PARTITION BY sensor_id, location_id, datetime_local, {_MEASURES}
    ORDER BY dist NULLS LAST, after, r_pm25 IS NULL, r_pm25 DESC, r_utc) AS rn
  FROM candidates
),
aligned_observations AS (
  SELECT sensor_id, location_id, datetime_local, {_MEASURES}, r_utc AS datetime_utc, r_pm25 AS pm25
  FROM ranked_candidates WHERE rn = 1
),
indexed_observations AS (
  SELECT * FROM (SELECT *, {AQI_CASE} AS aqi FROM aligned_observations WHERE pm25 IS NOT NULL) WHERE aqi IS NOT NULL
)"""

ALIGNED_OBSERVATIONS_SQL = f"WITH {ALIGNED_CTE} SELECT * FROM aligned_observations"

ALIGNMENT_MATCH_REPORT_SQL = f"""
WITH {ALIGNED_CTE}
SELECT sensor_id, location_id, count(*) AS weather_hours, count(pm25) AS matched,
       count(*) FILTER (WHERE pm25 IS NULL) AS missing_pm25
FROM aligned_observations GROUP BY ALL
"""

INDEXED_OBSERVATIONS_SQL = f"WITH {ALIGNED_CTE} SELECT * FROM indexed_observations"

MISSING_AQI_ROWS_SQL = f"""
WITH {ALIGNED_CTE}
SELECT sensor_id, location_id, datetime_local, datetime_utc, pm25
FROM (SELECT *, {AQI_CASE} AS aqi FROM aligned_observations WHERE pm25 IS NOT NULL) WHERE aqi IS NULL
"""

_ORDER = (
    f"PARTITION BY sensor_id ORDER BY datetime_local, ({_NULLS}), "
    + ", ".join(f"{m} NULLS FIRST" for m in _MEASURES.split(", "))
)

FIRST_ROWS_SQL = f"""
WITH {ALIGNED_CTE}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER ({_ORDER}) AS rn FROM indexed_observations
) WHERE rn <= 5
"""




def _rolling(n: int) -> str:
    frame = f"({_ORDER} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return (
        f"CASE WHEN count(aqi) OVER {frame} = {n} THEN avg(aqi) OVER {frame} END AS aqi_mean_{n}, "
        f"CASE WHEN count(aqi) OVER {frame} = {n} THEN stddev_samp(aqi) OVER {frame} END AS aqi_std_{n}"
    )


BASE_FEATURES_CTE = f"""{ALIGNED_CTE},
base_features AS (
  SELECT *, CAST(hour(datetime_local) AS INT) AS hour, CAST(day(datetime_local) AS INT) AS day,
         CAST(month(datetime_local) AS INT) AS month, CAST(year(datetime_local) AS INT) AS year,
         CAST(isodow(datetime_local) - 1 AS INT) AS day_of_week,
         CAST(isodow(datetime_local) >= 6 AS INT) AS is_weekend,
         {", ".join(f"lag(aqi, {k}) OVER ({_ORDER}) AS aqi_lag_{k}" for k in (1, 3, 6, 12, 24))},
         {_rolling(6)}, {_rolling(12)}, {_rolling(24)}
  FROM indexed_observations
),
label_entries AS (
  SELECT DISTINCT a.sensor_id, a.datetime_local,
         CAST((epoch_us(b.datetime_local) - epoch_us(a.datetime_local)) / 3600000000 AS INT) AS h, b.aqi
  FROM (SELECT DISTINCT sensor_id, datetime_local FROM indexed_observations) a
  JOIN indexed_observations b ON b.sensor_id = a.sensor_id
   AND b.datetime_local > a.datetime_local AND b.datetime_local <= a.datetime_local + INTERVAL 72 HOUR
  WHERE (epoch_us(b.datetime_local) - epoch_us(a.datetime_local)) % 3600000000 = 0
),
horizon_labels AS (
  SELECT k.sensor_id, k.datetime_local,
         list_transform(range(1, 73), lambda x: (list_filter(coalesce(e.entries, []), lambda y: y.h = x)[1]).aqi) AS target_aqi
  FROM (SELECT sensor_id, datetime_local FROM indexed_observations) k
  LEFT JOIN (SELECT sensor_id, datetime_local, list(struct_pack(h := h, aqi := aqi)) AS entries FROM label_entries GROUP BY ALL) e
  USING (sensor_id, datetime_local)
),
labelled_features AS (
  SELECT b.*, l.target_aqi FROM base_features b
  JOIN (SELECT DISTINCT * FROM horizon_labels) l USING (sensor_id, datetime_local)
),
multi_horizon_features AS (
  SELECT * FROM labelled_features
  WHERE COLUMNS(* EXCLUDE (target_aqi)) IS NOT NULL AND list_count(target_aqi) = 72
)"""

BASE_FEATURES_SQL = f"WITH {BASE_FEATURES_CTE} SELECT * FROM base_features"

HORIZON_LABELS_SQL = f"WITH {BASE_FEATURES_CTE} SELECT * FROM horizon_labels"

MULTI_HORIZON_FEATURES_SQL = f"WITH {BASE_FEATURES_CTE} SELECT * FROM multi_horizon_features"

SINGLE_TARGET_FEATURES_SQL = f"""
WITH {BASE_FEATURES_CTE},
targeted AS (SELECT *, lead(aqi, 72) OVER ({_ORDER}) AS target_aqi FROM base_features)
SELECT * FROM targeted WHERE COLUMNS(*) IS NOT NULL
"""

FEATURE_ROW_SURVIVAL_SQL = f"""
WITH {BASE_FEATURES_CTE},
b AS (SELECT sensor_id, count(*) AS rows_before FROM base_features GROUP BY ALL),
a AS (SELECT sensor_id, count(*) AS rows_after FROM multi_horizon_features GROUP BY ALL)
SELECT sensor_id, rows_before, coalesce(rows_after, 0) AS rows_after, rows_before - coalesce(rows_after, 0) AS dropped
FROM b LEFT JOIN a USING (sensor_id)
"""

FEATURE_DUPLICATE_KEYS_SQL = f"""
WITH {BASE_FEATURES_CTE}
SELECT count(*) AS rows, count(*) - count(DISTINCT (sensor_id, datetime_local)) AS duplicate_keys
FROM multi_horizon_features
"""

SERIES_POSITIONS_SQL = f"""
WITH {ALIGNED_CTE}
SELECT sensor_id, datetime_local, CAST(row_number() OVER ({_ORDER}) - 1 AS BIGINT) AS position,
       count(*) OVER (PARTITION BY sensor_id) AS n
FROM indexed_observations
"""

READING_GAPS_SQL = f"""
WITH {ALIGNED_CTE},
nxt AS (
  SELECT sensor_id, datetime_local AS t, lead(datetime_local) OVER ({_ORDER}) AS n FROM indexed_observations
)
SELECT sensor_id, t + INTERVAL 1 HOUR AS gap_start, n - INTERVAL 1 HOUR AS gap_end,
       CAST(floor((epoch_us(n - INTERVAL 1 HOUR) - epoch_us(t + INTERVAL 1 HOUR)) / 3600000000) + 1 AS BIGINT) AS missing_hours
FROM nxt WHERE n IS NOT NULL AND epoch_us(n) - epoch_us(t) > 3600000000
"""
