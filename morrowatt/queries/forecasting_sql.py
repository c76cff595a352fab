"""DuckDB reference SQL for forecasts and daily run outcomes."""

from morrowatt.queries.features_sql import demand_features, with_features, with_weather
from morrowatt.queries.monitoring_sql import NEW_LOG_ROWS, retrain_signal
from morrowatt.queries.quality_sql import DAILY_RULE_RESULTS
from morrowatt.queries.registry_sql import (
    CHAMPIONS,
    with_prediction,
    with_serving_version,
)
from morrowatt.queries.snapshot_sql import (
    ACTUALS,
    FORECASTS,
    INFERENCE_LOG,
    REQUESTS,
    WEATHER,
    with_calendar,
)


def _expand_days_to_hours(days: str) -> str:
    return f"(SELECT *, forecast_date + to_hours(unnest(range(24))) AS ts FROM {days})"


def _upserted_forecasts(days: str) -> str:
    return f"""
    WITH issued AS (
        SELECT location_id, forecast_date, ts AS target_hour, predicted_mw,
            forecast_date::TIMESTAMP AS forecast_created_at, model_version
        FROM {with_prediction(with_features(_expand_days_to_hours(days)))} WHERE model_version IS NOT NULL
    )
    SELECT * FROM issued UNION ALL BY NAME SELECT * FROM {FORECASTS} ANTI JOIN issued USING (location_id, forecast_date)
    """


def score_requests(routed_requests: str) -> str:
    return f"""
    SELECT request_id, location_id, ts, feature_ts, model_version,
        if(feature_ts IS NULL, NULL, predicted_mw) AS predicted_mw
    FROM {with_prediction(with_features(routed_requests))}
    """


SCORED_REQUESTS = score_requests(
    f"(FROM {REQUESTS} LEFT JOIN {CHAMPIONS} USING (location_id))"
)

NEXT_DAY_FORECASTS = _upserted_forecasts(
    f"(SELECT *, DATE '2018-04-01' AS forecast_date FROM {CHAMPIONS})"
)

_REISSUE_DAYS = """(
    SELECT location_id, DATE '2018-03-18' + unnest(range(14))::INT AS forecast_date
    FROM (SELECT DISTINCT location_id FROM model_aliases)
)"""

REISSUED_FORECASTS = _upserted_forecasts(
    with_serving_version(_REISSUE_DAYS, "forecast_date + INTERVAL 5 HOUR")
)


def _forecast_step_cte(ahead: int) -> str:
    spine = _expand_days_to_hours(
        f"(SELECT *, DATE '2018-03-25' + {ahead} AS forecast_date FROM models)"
    )
    features = with_calendar(
        with_weather(demand_features(spine, f"demand_{ahead - 1}"), "weather"), "ts"
    )
    return f"""demand_{ahead} AS MATERIALIZED (
        FROM demand_{ahead - 1} UNION ALL
        SELECT location_id, ts, predicted_mw FROM {with_prediction(f'(FROM {features} JOIN models USING (location_id))')}
    )"""


WEEK_FORECAST = f"""
WITH demand_0 AS MATERIALIZED (SELECT location_id, ts, demand_mw FROM {ACTUALS} WHERE ts < TIMESTAMP '2018-03-26'),
weather AS MATERIALIZED {WEATHER},
models AS MATERIALIZED (FROM {CHAMPIONS} SEMI JOIN demand_0 USING (location_id)),
{', '.join(map(_forecast_step_cte, range(1, 8)))}
SELECT location_id, ts AS target_hour, (ts::DATE - DATE '2018-03-25')::INT AS days_ahead, model_version,
    demand_mw AS predicted_mw
FROM demand_7 JOIN models USING (location_id) WHERE ts >= TIMESTAMP '2018-03-26'
"""

DAILY_OUTCOMES = f"""
WITH statuses AS (
    SELECT location_id, CASE
        WHEN location_id NOT IN (SELECT location_id FROM bronze_demand WHERE ts::DATE = DATE '2018-03-31')
            THEN 'no_data'
        WHEN location_id IN (SELECT location_id FROM ({DAILY_RULE_RESULTS}) WHERE NOT passed) THEN 'gate_failed'
        WHEN location_id NOT IN (SELECT location_id FROM {CHAMPIONS}) THEN 'no_champion'
        ELSE 'ok'
    END AS status
    FROM locations
),
appended AS (FROM ({NEW_LOG_ROWS}) WHERE target_hour < TIMESTAMP '2018-04-01'),
enlarged AS (FROM {INFERENCE_LOG} UNION ALL BY NAME FROM appended),
served AS (
    SELECT location_id, 'ok' AS status, model_version, max(predicted_mw) AS peak_mw,
        (SELECT count(*) FROM appended a WHERE a.location_id = f.location_id) AS logged_rows, latest_mape, needs_retrain
    FROM ({NEXT_DAY_FORECASTS}) f JOIN {retrain_signal('enlarged')} USING (location_id)
    WHERE forecast_date = DATE '2018-04-01' GROUP BY f.location_id, model_version, latest_mape, needs_retrain
)
SELECT * FROM statuses LEFT JOIN served USING (location_id, status)
"""
