"""DuckDB SQL for the training steps that do not depend on a fitted model."""

from morrowatt.queries.features_sql import HOLDOUT, TRAINING_SET, with_features
from morrowatt.queries.monitoring_sql import RETRAIN_SIGNAL
from morrowatt.queries.quality_sql import TRAINING_VERDICTS
from morrowatt.queries.registry_sql import ALIAS_OVERVIEW, MODEL_COMPARISON
from morrowatt.queries.snapshot_sql import ACTUALS, mape

POOLED_EXAMPLES = f"SELECT * FROM {with_features(f'(FROM {ACTUALS} WHERE demand_mw BETWEEN 10000 AND 50000)')}"

# Training run results, excluding the challenger's error and the promotion decision that depends on it.
TRAINING_OUTCOMES = f"""
WITH sizes AS (
    SELECT location_id, count(*) AS train_rows FROM ({TRAINING_SET}) GROUP BY ALL HAVING NOT bool_and(is_validation)
),
statuses AS (
    SELECT location_id, CASE WHEN NOT passed THEN 'gate_failed' WHEN train_rows IS NULL THEN 'too_short'
        ELSE 'trained' END AS status
    FROM ({TRAINING_VERDICTS}) LEFT JOIN sizes USING (location_id)
),
highest AS (
    SELECT location_id, max(model_version::HUGEINT) AS number
    FROM (FROM model_versions UNION ALL BY NAME FROM model_aliases) GROUP BY ALL
),
trained AS (
    SELECT location_id, 'trained' AS status, cutoff, train_rows, (coalesce(number, 0) + 1)::TEXT AS model_version,
        champion_mape, tso_mape, naive_mape
    FROM sizes JOIN ({MODEL_COMPARISON}) USING (location_id) LEFT JOIN highest USING (location_id)
    JOIN (SELECT location_id, cutoff, {mape('lag_24h', 'demand_mw')} AS naive_mape FROM ({HOLDOUT}) GROUP BY ALL)
        USING (location_id)
)
SELECT * FROM statuses LEFT JOIN trained USING (location_id, status)
"""

DEGRADED_LOCATIONS = f"""
SELECT location_id, status, champion_version
FROM ({RETRAIN_SIGNAL}) JOIN ({TRAINING_OUTCOMES}) USING (location_id) JOIN ({ALIAS_OVERVIEW}) USING (location_id)
WHERE needs_retrain
"""

HOLDOUT_OF_LONG_HISTORIES = f"""
SELECT location_id, ts, train_rows, demand_mw, lag_24h
FROM ({HOLDOUT})
JOIN (SELECT location_id, count(*) AS train_rows FROM ({TRAINING_SET}) GROUP BY ALL) USING (location_id)
WHERE train_rows >= 336
"""
