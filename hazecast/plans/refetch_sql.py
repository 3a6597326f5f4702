"""Reference SQL of the weather requests to send again."""

from hazecast.plans.ingest_sql import WEATHER_PAYLOAD_VALIDATION_SQL
from hazecast.plans.observations_sql import ALIGNED_CTE

WEATHER_REFETCH_PLAN_SQL = f"""
WITH {ALIGNED_CTE},
failed AS (SELECT location_id, start_date, count(*) AS n FROM ({WEATHER_PAYLOAD_VALIDATION_SQL}) GROUP BY ALL),
waiting AS (
  SELECT r.location_id, CAST(r.datetime_local AS DATE) AS d
  FROM pm25_readings r ASOF LEFT JOIN (SELECT DISTINCT location_id, datetime_local AS t FROM weather_history) w
    ON r.location_id = w.location_id AND r.datetime_local + INTERVAL 30 MINUTE >= w.t
  WHERE r.pm25 IS NOT NULL AND r.datetime_local IS NOT NULL AND (w.t IS NULL OR w.t < r.datetime_local - INTERVAL 30 MINUTE)),
requests AS (
  SELECT CAST(s AS DATE) AS start_date, least(CAST(s + INTERVAL 1 MONTH AS DATE), DATE '2025-03-04') AS end_date
  FROM generate_series(TIMESTAMP '2019-05-23', TIMESTAMP '2025-03-04', INTERVAL 1 MONTH) g(s))
SELECT w.location_id, q.start_date, q.end_date, any_value(l.latitude) AS latitude, any_value(l.longitude) AS longitude,
  count(*) AS stranded_readings, coalesce(any_value(f.n), 0) AS failed_payloads
FROM waiting w ASOF JOIN requests q ON w.d >= q.start_date
LEFT JOIN locations l ON l.location_id = w.location_id
LEFT JOIN failed f ON f.location_id = w.location_id AND f.start_date = q.start_date
WHERE w.d <= DATE '2025-03-04' GROUP BY w.location_id, q.start_date, q.end_date
"""
