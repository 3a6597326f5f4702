"""Reference SQL (DuckDB) for the split, the persistence baseline and issued-forecast accuracy."""

import re

from hazecast.plans.observations_sql import BASE_FEATURES_CTE
from hazecast.schemas import VIEW_FEATURES

SPLIT_CTE = f"""{BASE_FEATURES_CTE},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY datetime_local) - 1 AS pos,
         count(*) OVER (PARTITION BY sensor_id) AS n
  FROM multi_horizon_features
),
split_rows AS (
  SELECT *, CASE WHEN pos < floor(n * 0.70::DOUBLE) THEN 'train'
                 WHEN pos < floor(n * 0.85::DOUBLE) THEN 'validation' ELSE 'test' END AS split
  FROM numbered
),
persistence AS (
  SELECT sensor_id, datetime_local, split, CAST(h AS INT) AS horizon,
         CAST(target_aqi[h] AS DOUBLE) AS y, CAST(aqi AS DOUBLE) AS p
  FROM split_rows, range(1, 73) r(h) WHERE split <> 'train'
)"""


def _per_group(source: str, by: str) -> str:
    return f"""
SELECT {by}, count(*) AS n, sum(abs(y - p)) AS sae, sum((y - p) * (y - p)) AS sse,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN min(y) = max(y) THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM {source} WHERE y IS NOT NULL AND p IS NOT NULL GROUP BY {by}"""


CHRONOLOGICAL_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT sensor_id, datetime_local, split FROM split_rows"

PERSISTENCE_PREDICTIONS_SQL = f"WITH {SPLIT_CTE} SELECT * FROM persistence"

PERSISTENCE_FORECAST_METRICS_SQL = f"""
WITH {SPLIT_CTE}, per AS ({_per_group('persistence', 'split, horizon')})
SELECT split, CAST(sum(n) AS BIGINT) AS n, sum(sae) / sum(n) AS mae, sqrt(sum(sse) / sum(n)) AS rmse, avg(r2) AS r2
FROM per GROUP BY split
"""

PERSISTENCE_HORIZON_METRICS_SQL = f"""
WITH {SPLIT_CTE}, per AS ({_per_group("(SELECT * FROM persistence WHERE split = 'test')", 'horizon')})
SELECT horizon, n, sae / n AS mae, sqrt(sse / n) AS rmse, r2, horizon IN (1, 6, 12, 24, 36, 48, 60, 72) AS reported
FROM per
"""

FORECAST_PAIRS_CTE = f"""{BASE_FEATURES_CTE},
observed AS (SELECT DISTINCT sensor_id, datetime_local, CAST(aqi AS DOUBLE) AS y FROM indexed_observations),
issued AS (
  SELECT sensor_id, model_version, horizon, issued_local + horizon * INTERVAL 1 HOUR AS datetime_local,
         predicted_aqi AS p
  FROM (SELECT DISTINCT * FROM aqi_forecasts) WHERE predicted_aqi IS NOT NULL
),
forecast_pairs AS (SELECT * FROM issued JOIN observed USING (sensor_id, datetime_local))"""

FORECAST_ACCURACY_BY_HORIZON_SQL = f"""
WITH {FORECAST_PAIRS_CTE}, per AS ({_per_group('forecast_pairs', 'model_version, horizon')})
SELECT model_version, horizon, n, sae / n AS mae, sqrt(sse / n) AS rmse, r2 FROM per
"""

FORECAST_ACCURACY_OVERALL_SQL = f"""
WITH {FORECAST_PAIRS_CTE}, per AS ({_per_group('forecast_pairs', 'model_version, horizon')})
SELECT model_version, CAST(sum(n) AS BIGINT) AS n, sum(sae) / sum(n) AS mae, sqrt(sum(sse) / sum(n)) AS rmse, avg(r2) AS r2
FROM per GROUP BY model_version
"""


def _renamed_chain(prefix: str, reading_source: str) -> str:
    """The feature chain with its CTE names prefixed and readings taken from ``reading_source``."""
    names = re.findall(r"^(\w+) AS \(", BASE_FEATURES_CTE, flags=re.M)
    text = BASE_FEATURES_CTE
    for name in sorted(names, key=len, reverse=True):
        text = re.sub(rf"\b{name}\b", f"{prefix}{name}", text)
    return text.replace("FROM reading_chunks", f"FROM {reading_source}")


# The published feature table: every row of the full insert, plus each row of the
# insert over landings before 2023-01-01 UTC whose key the full insert lacks.
FEATURE_TABLE_CTE = f"""{BASE_FEATURES_CTE},
{_renamed_chain("early_", "(SELECT * FROM reading_chunks WHERE landed_at < TIMESTAMPTZ '2023-01-01 00:00:00+00')")},
feature_table AS (
  SELECT * FROM multi_horizon_features
  UNION ALL
  SELECT * FROM early_multi_horizon_features e
  WHERE NOT EXISTS (SELECT 1 FROM multi_horizon_features f WHERE f.sensor_id = e.sensor_id AND f.datetime_local = e.datetime_local)
)"""

FEATURE_TABLE_UPSERT_SQL = f"WITH {FEATURE_TABLE_CTE} SELECT * FROM feature_table"

TRAINING_VIEW_SQL = f"WITH {FEATURE_TABLE_CTE} SELECT sensor_id, datetime_local, {', '.join(VIEW_FEATURES)}, target_aqi FROM feature_table"

SPLIT_SHAPES_SQL = f"""
WITH {FEATURE_TABLE_CTE},
numbered AS (
  SELECT sensor_id, datetime_local, row_number() OVER (PARTITION BY sensor_id ORDER BY datetime_local) - 1 AS pos,
         count(*) OVER (PARTITION BY sensor_id) AS n
  FROM feature_table
),
labelled AS (
  SELECT *, CASE WHEN pos < floor(n * 0.70::DOUBLE) THEN 'train'
                 WHEN pos < floor(n * 0.85::DOUBLE) THEN 'validation' ELSE 'test' END AS split
  FROM numbered
),
per AS (SELECT split, count(*) AS rows, min(datetime_local) AS first_local, max(datetime_local) AS last_local FROM labelled GROUP BY split)
SELECT s.split, CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(26 AS INT) AS feature_count, CAST(72 AS INT) AS label_count,
       first_local, last_local
FROM (VALUES ('train'), ('validation'), ('test')) s(split) LEFT JOIN per USING (split)
"""
