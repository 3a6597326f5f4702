"""Reference SQL (DuckDB) for the ingest jobs, over the landed tables as views.

Each constant states, in plain SQL, what the job of the same name returns; the
tests run both and compare. Fragments ending in ``_CTE`` are common table
expressions that later statements build on.
"""

# A zoned ISO time (UTC readings) and an ISO time whose zone is optional (local texts).
ZONED = r"'\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})'"
LOCAL = r"'\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?'"


def instant(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, {ZONED}) THEN TRY_CAST({text} AS TIMESTAMPTZ) END"


def wall_clock(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, {LOCAL}) "
        f"THEN TRY_CAST(regexp_replace({text}, '(Z|[+-]\\d{{2}}:?\\d{{2}})$', '') AS TIMESTAMP) END"
    )


PM25_READINGS_CTE = f"""
lines AS (
  SELECT DISTINCT location_id, sensor_id, datetime_utc, datetime_local, pm25 FROM reading_chunks
),
parsed_lines AS (
  SELECT location_id, sensor_id, datetime_local AS local_text,
         {instant('datetime_utc')} AS utc, {wall_clock('datetime_local')} AS local,
         CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25
  FROM lines
),
pm25_readings AS (
  SELECT location_id, sensor_id, utc AS datetime_utc, local AS datetime_local, pm25
  FROM parsed_lines WHERE utc IS NOT NULL AND (local_text IS NULL OR local IS NOT NULL)
)"""

PM25_READINGS_SQL = f"WITH {PM25_READINGS_CTE} SELECT * FROM pm25_readings"

CHUNK_FILE_INVENTORY_SQL = f"""
WITH per_line AS (
  SELECT source_file, location_id, sensor_id, datetime_utc, datetime_local, pm25, landed_at, count(*) AS n
  FROM reading_chunks GROUP BY ALL
), labelled AS (
  SELECT *, {instant('datetime_utc')} AS utc,
         NULLIF(regexp_extract(source_file, '_(\\d{{4}}_\\d{{2}})(_rev)?\\.csv$', 1), '') AS label
  FROM per_line
), bounded AS (
  SELECT *, (make_date(CAST(substr(label, 1, 4) AS INT), CAST(substr(label, 6, 2) AS INT), 23)
             + INTERVAL 1 MONTH)::TIMESTAMP AT TIME ZONE 'UTC' AS chunk_end
  FROM labelled
)
SELECT source_file, any_value(sensor_id) AS sensor_id, any_value(location_id) AS location_id,
       CAST(sum(n) AS BIGINT) AS lines,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_lines,
       min(utc) AS first_utc, max(utc) AS last_utc,
       min(landed_at) AS landed_first, max(landed_at) AS landed_last,
       any_value(label) AS label,
       CAST(coalesce(sum(CASE WHEN utc >= chunk_end THEN n END), 0) AS BIGINT) AS spill_lines
FROM bounded GROUP BY source_file
"""

TIME_TEXT_FORMS_SQL = """
WITH forms AS (
  SELECT source_file, 'datetime_utc' AS column_name, regexp_replace(datetime_utc, '[0-9]', '9', 'g') AS form FROM reading_chunks
  UNION ALL
  SELECT source_file, 'datetime_local', regexp_replace(datetime_local, '[0-9]', '9', 'g') FROM reading_chunks
)
SELECT column_name, form, count(*) AS rows, count(DISTINCT source_file) AS files FROM forms GROUP BY ALL
"""

READING_DUPLICATE_KEYS_SQL = f"""
WITH {PM25_READINGS_CTE},
per_time AS (
  SELECT sensor_id, datetime_utc, count(*) AS n,
         count(DISTINCT pm25) + max(CASE WHEN pm25 IS NULL THEN 1 ELSE 0 END) AS vals
  FROM pm25_readings GROUP BY ALL
)
SELECT sensor_id, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_keys,
       CAST(count(*) FILTER (WHERE vals > 1) AS BIGINT) AS conflicting_keys
FROM per_time GROUP BY sensor_id
"""

READING_TIME_COVERAGE_SQL = f"""
WITH {PM25_READINGS_CTE}
SELECT sensor_id, any_value(location_id) AS location_id, count(*) AS rows,
       min(datetime_utc) AS first_utc, max(datetime_utc) AS last_utc,
       min(datetime_local) AS first_local, max(datetime_local) AS last_local
FROM pm25_readings GROUP BY sensor_id
"""

# US EPA PM2.5 breakpoints as a SQL CASE, evaluated in doubles and rounded half to even.
AQI_CASE = """CASE
  WHEN pm25 >= 0.0 AND pm25 <= 12.0 THEN CAST(round_even((50.0::DOUBLE - 0.0::DOUBLE) / (12.0::DOUBLE - 0.0::DOUBLE) * (pm25 - 0.0::DOUBLE) + 0.0::DOUBLE, 0) AS INT)
  WHEN pm25 >= 12.1::DOUBLE AND pm25 <= 35.4::DOUBLE THEN CAST(round_even((100.0::DOUBLE - 51.0::DOUBLE) / (35.4::DOUBLE - 12.1::DOUBLE) * (pm25 - 12.1::DOUBLE) + 51.0::DOUBLE, 0) AS INT)
  WHEN pm25 >= 35.5::DOUBLE AND pm25 <= 55.4::DOUBLE THEN CAST(round_even((150.0::DOUBLE - 101.0::DOUBLE) / (55.4::DOUBLE - 35.5::DOUBLE) * (pm25 - 35.5::DOUBLE) + 101.0::DOUBLE, 0) AS INT)
  WHEN pm25 >= 55.5::DOUBLE AND pm25 <= 150.4::DOUBLE THEN CAST(round_even((200.0::DOUBLE - 151.0::DOUBLE) / (150.4::DOUBLE - 55.5::DOUBLE) * (pm25 - 55.5::DOUBLE) + 151.0::DOUBLE, 0) AS INT)
  WHEN pm25 >= 150.5::DOUBLE AND pm25 <= 250.4::DOUBLE THEN CAST(round_even((300.0::DOUBLE - 201.0::DOUBLE) / (250.4::DOUBLE - 150.5::DOUBLE) * (pm25 - 150.5::DOUBLE) + 201.0::DOUBLE, 0) AS INT)
  WHEN pm25 >= 250.5::DOUBLE AND pm25 <= 350.4::DOUBLE THEN CAST(round_even((400.0::DOUBLE - 301.0::DOUBLE) / (350.4::DOUBLE - 250.5::DOUBLE) * (pm25 - 250.5::DOUBLE) + 301.0::DOUBLE, 0) AS INT)
  WHEN pm25 >= 350.5::DOUBLE AND pm25 <= 500.4::DOUBLE THEN CAST(round_even((500.0::DOUBLE - 401.0::DOUBLE) / (500.4::DOUBLE - 350.5::DOUBLE) * (pm25 - 350.5::DOUBLE) + 401.0::DOUBLE, 0) AS INT)
END"""

READING_AQI_SQL = f"""
WITH {PM25_READINGS_CTE}
SELECT sensor_id, datetime_utc, datetime_local, pm25, {AQI_CASE} AS aqi FROM pm25_readings
"""

SENSOR_WINDOW_SCAN_SQL = f"""
WITH {PM25_READINGS_CTE}
SELECT * FROM pm25_readings
WHERE location_id = 2178
  AND datetime_utc >= TIMESTAMPTZ '2021-01-01 00:00:00+00' AND datetime_utc < TIMESTAMPTZ '2021-04-01 00:00:00+00'
"""

_ARRAYS = ["time", "temperature_2m", "relative_humidity_2m", "surface_pressure", "wind_speed_10m",
           "wind_direction_10m", "precipitation", "cloud_cover"]
_MISSING = " OR ".join(["hourly IS NULL"] + [f"hourly.{a} IS NULL" for a in _ARRAYS])
_UNEQUAL = " OR ".join(f"len(hourly.{a}) <> len(hourly.time)" for a in _ARRAYS[1:])

WEATHER_HISTORY_CTE = f"""
valid_payloads AS (
  SELECT * FROM weather_payloads WHERE NOT coalesce({_MISSING} OR {_UNEQUAL}, TRUE)
),
unzipped AS (
  SELECT location_id, unnest(hourly.time) AS t, unnest(hourly.temperature_2m) AS temperature,
         unnest(hourly.relative_humidity_2m) AS humidity, unnest(hourly.surface_pressure) AS pressure,
         unnest(hourly.wind_speed_10m) AS wind_speed, unnest(hourly.wind_direction_10m) AS wind_direction,
         unnest(hourly.precipitation) AS precipitation, unnest(hourly.cloud_cover) AS cloud_cover
  FROM valid_payloads
),
weather_history AS (
  SELECT DISTINCT location_id, {wall_clock('t')} AS datetime_local, temperature, humidity, pressure,
         wind_speed, wind_direction, precipitation, cloud_cover
  FROM unzipped
)"""

WEATHER_HISTORY_SQL = f"WITH {WEATHER_HISTORY_CTE} SELECT * FROM weather_history"

_MEASURE_LENS = ", ".join(f"len(hourly.{a})" for a in _ARRAYS[1:])

WEATHER_PAYLOAD_VALIDATION_SQL = f"""
WITH bad AS (
  SELECT DISTINCT * FROM weather_payloads WHERE coalesce({_MISSING} OR {_UNEQUAL}, TRUE)
)
SELECT location_id, start_date, end_date, landed_at,
       CASE WHEN {_MISSING} THEN 'missing' ELSE 'length' END AS reason,
       CAST(len(hourly.time) AS INT) AS time_len,
       CAST(least({_MEASURE_LENS}) AS INT) AS min_len,
       CAST(greatest({_MEASURE_LENS}) AS INT) AS max_len
FROM bad
"""

WEATHER_DUPLICATE_KEYS_SQL = f"""
WITH {WEATHER_HISTORY_CTE},
per_hour AS (SELECT location_id, datetime_local, count(*) AS n FROM weather_history GROUP BY ALL)
SELECT location_id, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS conflicting_hours
FROM per_hour GROUP BY location_id
"""

WEATHER_TIME_COVERAGE_SQL = f"""
WITH {WEATHER_HISTORY_CTE},
per_hour AS (SELECT location_id, datetime_local, count(*) AS n FROM weather_history GROUP BY ALL),
span AS (
  SELECT location_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS hours,
         min(datetime_local) AS first_local, max(datetime_local) AS last_local
  FROM per_hour GROUP BY location_id
),
on_grid AS (
  SELECT p.location_id, count(*) AS g FROM per_hour p JOIN span s USING (location_id)
  WHERE (epoch_us(p.datetime_local) - epoch_us(s.first_local)) % 3600000000 = 0 GROUP BY p.location_id
)
SELECT s.location_id, rows, hours, first_local, last_local,
       CAST(floor((epoch_us(last_local) - epoch_us(first_local)) / 3600000000) + 1 - coalesce(g, 0) AS BIGINT) AS missing_hours
FROM span s LEFT JOIN on_grid USING (location_id)
"""

WEATHER_WINDOW_SCAN_SQL = f"""
WITH {WEATHER_HISTORY_CTE}
SELECT * FROM weather_history
WHERE location_id = 2178 AND datetime_local >= TIMESTAMP '2022-11-01 00:00:00'
  AND datetime_local < TIMESTAMP '2022-12-01 00:00:00'
"""

USED_PAGES_CTE = """
latest_pages AS (
  SELECT sensor_id, chunk_start, page,
         coalesce(arg_max(results, landed_at), []) AS results
  FROM (SELECT DISTINCT * FROM measurement_pages) GROUP BY ALL
),
flagged_pages AS (
  SELECT *, len(results) AS n_results,
         page >= 1 AND coalesce(sum(CASE WHEN page >= 1 AND len(results) = 1000 THEN 1 ELSE 0 END) OVER (
           PARTITION BY sensor_id, chunk_start ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = page - 1 AS used
  FROM latest_pages
)"""

MEASUREMENT_PAGE_ASSEMBLY_SQL = f"""
WITH {USED_PAGES_CTE}
SELECT sensor_id, chunk_start, CAST(count(*) AS INT) AS pages_landed,
       CAST(count(*) FILTER (WHERE used AND n_results > 0) AS INT) AS pages_used,
       CAST(coalesce(sum(n_results) FILTER (WHERE used), 0) AS BIGINT) AS results
FROM flagged_pages GROUP BY ALL
"""

POLLUTANT_HISTORY_CTE = f"""{USED_PAGES_CTE},
page_results AS (
  SELECT sensor_id, chunk_start, unnest(results) AS r FROM flagged_pages WHERE used
),
parsed_results AS (
  SELECT sensor_id, chunk_start, {instant('r.period.datetimeFrom.utc')} AS datetime_utc,
         {wall_clock('r.period.datetimeFrom.local')} AS datetime_local,
         CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value
  FROM page_results
),
pollutant_history AS (
  SELECT DISTINCT p.sensor_id, s.parameter, p.datetime_utc, p.datetime_local, p.value
  FROM parsed_results p LEFT JOIN sensors s USING (sensor_id)
  WHERE p.datetime_utc IS NOT NULL AND p.datetime_local IS NOT NULL
)"""

POLLUTANT_HISTORY_SQL = f"WITH {POLLUTANT_HISTORY_CTE} SELECT * FROM pollutant_history"

CHUNK_PARTITION_REWRITE_SQL = f"""
WITH {POLLUTANT_HISTORY_CTE}
SELECT DISTINCT p.sensor_id, p.chunk_start, s.parameter, p.datetime_utc, p.datetime_local, p.value
FROM parsed_results p LEFT JOIN sensors s USING (sensor_id)
WHERE p.datetime_utc IS NOT NULL AND p.datetime_local IS NOT NULL
"""

LOCATION_SENSORS_SQL = """
SELECT s.location_id, s.sensor_id, s.parameter, s.units, l.name
FROM sensors s JOIN locations l USING (location_id)
"""

LOCATIONS_WITHIN_SQL = """
WITH placed AS (SELECT location_id, latitude, longitude FROM locations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a.location_id, b.location_id AS neighbor_id,
         2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_m
  FROM placed a JOIN placed b ON a.location_id <> b.location_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY location_id ORDER BY distance_m, neighbor_id) AS INT) AS rank
  FROM pairs WHERE distance_m <= 25000
)
SELECT * FROM ranked WHERE rank <= 20
"""

BACKFILL_WINDOWS_SQL = """
WITH RECURSIVE bounded AS (
  SELECT sensor_id, CAST(datetime_first AS DATE) AS s, CAST(datetime_last AS DATE) + 1 AS e
  FROM sensors WHERE datetime_first IS NOT NULL AND datetime_last IS NOT NULL
),
chunks AS (
  SELECT sensor_id, 0 AS chunk_no, s AS chunk_start, e FROM bounded WHERE s < e
  UNION ALL
  SELECT sensor_id, chunk_no + 1, CAST(chunk_start + INTERVAL 1 MONTH AS DATE), e FROM chunks
  WHERE CAST(chunk_start + INTERVAL 1 MONTH AS DATE) < e
)
SELECT sensor_id, CAST(chunk_no AS INT) AS chunk_no, chunk_start,
       least(CAST(chunk_start + INTERVAL 1 MONTH AS DATE), e) AS chunk_end,
       CAST(chunk_start AS TIMESTAMP) AT TIME ZONE 'UTC' AS from_utc,
       CAST(least(CAST(chunk_start + INTERVAL 1 MONTH AS DATE), e) AS TIMESTAMP) AT TIME ZONE 'UTC' AS to_utc,
       strftime(chunk_start, '%Y_%m') AS label
FROM chunks
"""
