"""Reference SQL of the city outlook and the pollution episodes, over the landed tables."""

from hazecast.plans.observations_sql import ALIGNED_CTE

_ISSUED = "issued AS (SELECT DISTINCT * FROM aqi_forecasts WHERE predicted_aqi IS NOT NULL AND NOT isnan(predicted_aqi))"

CITY_OUTLOOK_SQL = f"""
WITH {_ISSUED},
placed AS (
  SELECT i.*, country_code, locality, CAST((horizon - 1) // 24 + 1 AS INT) AS day
  FROM issued i JOIN (SELECT DISTINCT sensor_id, country_code, locality FROM sensors JOIN locations USING (location_id)) USING (sensor_id)
  WHERE horizon BETWEEN 1 AND 72 AND locality IS NOT NULL),
means AS (
  SELECT model_version, country_code, locality, issued_local, day, count(*) AS sensors, avg(m) AS mean_aqi
  FROM (SELECT model_version, country_code, locality, issued_local, day, sensor_id, avg(predicted_aqi) AS m FROM placed GROUP BY ALL) GROUP BY ALL),
worst AS (
  SELECT * FROM placed
  QUALIFY row_number() OVER (PARTITION BY model_version, country_code, locality, issued_local, day ORDER BY predicted_aqi DESC, horizon) = 1)
SELECT m.model_version, m.country_code, m.locality, m.issued_local, m.day, CAST(m.issued_local AS DATE) + (m.day - 1) AS forecast_date,
  m.sensors, m.mean_aqi, w.predicted_aqi AS max_aqi, w.issued_local + to_hours(w.horizon) AS worst_local
FROM means m JOIN worst w ON m.model_version = w.model_version AND m.country_code IS NOT DISTINCT FROM w.country_code
  AND m.locality = w.locality AND m.issued_local = w.issued_local AND m.day = w.day
"""

POLLUTION_EPISODES_SQL = f"""
WITH {ALIGNED_CTE}, {_ISSUED},
hourly AS (SELECT sensor_id, datetime_local AS t, max(aqi) AS aqi FROM indexed_observations GROUP BY ALL),
high AS (SELECT *, lag(t) OVER (PARTITION BY sensor_id ORDER BY t) AS before FROM hourly WHERE aqi >= 151),
numbered AS (
  SELECT *, sum(CASE WHEN before = t - INTERVAL 1 HOUR THEN 0 ELSE 1 END) OVER (PARTITION BY sensor_id ORDER BY t) AS episode FROM high),
found AS (
  SELECT sensor_id, min(t) AS episode_start, max(t) AS episode_end, count(*) AS hours, max(aqi) AS peak_aqi FROM numbered GROUP BY sensor_id, episode)
SELECT f.*, count(i.sensor_id) > 0 AS covered, min(i.issued_local) FILTER (i.predicted_aqi >= 151) AS first_warning_local
FROM found f LEFT JOIN issued i ON i.sensor_id = f.sensor_id AND i.issued_local < f.episode_start
  AND i.issued_local + to_hours(i.horizon) BETWEEN f.episode_start AND f.episode_end
GROUP BY ALL
"""
