"""DuckDB SQL for the inference log and monitoring reports."""

from morrowatt.queries.registry_sql import ALIAS_OVERVIEW
from morrowatt.queries.snapshot_sql import (
    ACTUALS,
    FORECASTS,
    INFERENCE_LOG,
    error,
    mape,
    number,
    with_calendar,
)

MAPE_AGGREGATES = f"{mape('predicted_mw', 'actual_mw')} AS mape, {mape('tso_forecast_mw', 'actual_mw')} AS tso_mape"

FORECASTS_WITH_ACTUALS = f"""(
    SELECT f.*, demand_mw AS actual_mw, tso_forecast_mw,
        100 * abs(predicted_mw - demand_mw) / nullif(demand_mw, 0) AS abs_pct_error,
        TIMESTAMP '2018-04-01 05:30:00' AS scored_at
    FROM {FORECASTS} f JOIN {ACTUALS} a ON a.location_id = f.location_id AND ts = target_hour
    WHERE demand_mw IS NOT NULL
)"""

NEW_LOG_ROWS = f"SELECT * FROM {FORECASTS_WITH_ACTUALS} ANTI JOIN inference_log USING (location_id, forecast_date)"

_HOUR_JOIN_CONDITION = "l.location_id = p.location_id AND l.target_hour = p.target_hour"

UPSERTED_LOG = f"""
SELECT location_id, forecast_date, target_hour,
    if(EXISTS (FROM inference_log l WHERE {_HOUR_JOIN_CONDITION}), 'changed', 'missing_hour') AS reason,
    model_version, predicted_mw, actual_mw, abs_pct_error
FROM {FORECASTS_WITH_ACTUALS} p SEMI JOIN inference_log USING (location_id, forecast_date)
WHERE NOT EXISTS (
    FROM {INFERENCE_LOG} l WHERE {_HOUR_JOIN_CONDITION} AND l.actual_mw = p.actual_mw AND l.predicted_mw IS NOT DISTINCT FROM p.predicted_mw
)
"""


def daily_metrics(log: str = INFERENCE_LOG) -> str:
    return f"""(
        SELECT location_id, forecast_date, {MAPE_AGGREGATES}, count(*) AS hours,
            first(model_version ORDER BY target_hour DESC, model_version::HUGEINT DESC) AS model_version
        FROM {log} GROUP BY location_id, forecast_date
    )"""


def retrain_signal(log: str = INFERENCE_LOG) -> str:
    return f"""(
        SELECT location_id, count(mape)::INT AS recent_days, min(mape) AS lowest_mape, baseline_mape,
            count(mape) = 3 AND coalesce(min(mape) > 1.25 * baseline_mape, false) AS needs_retrain,
            arg_max(mape, forecast_date) AS latest_mape
        FROM ({ALIAS_OVERVIEW}) LEFT JOIN (
            SELECT * FROM {daily_metrics(log)} WHERE mape IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY forecast_date DESC) <= 3
        ) USING (location_id)
        GROUP BY location_id, baseline_mape
    )"""


RETRAIN_SIGNAL = f"SELECT * EXCLUDE (latest_mape) FROM {retrain_signal()}"

MONITORED_DAYS = f"""
WITH enlarged AS (FROM {INFERENCE_LOG} UNION ALL BY NAME FROM ({NEW_LOG_ROWS}))
SELECT d.*, coalesce(needs_retrain, false) AS needs_retrain
FROM {daily_metrics('enlarged')} d LEFT JOIN {retrain_signal('enlarged')} USING (location_id)
"""

DEGRADATION_EPISODES = f"""
WITH days AS (
    SELECT location_id, forecast_date, mape, coalesce(mape > 1.25 * {number('tags.holdout_mape')}, false) AS bad
    FROM {daily_metrics()} LEFT JOIN model_versions USING (location_id, model_version) WHERE mape IS NOT NULL
)
SELECT location_id, min(forecast_date) AS first_date, list_sort(list(forecast_date))[3] AS trigger_date,
    max(forecast_date) AS last_date, count(*) AS bad_days, max(mape) AS worst_mape,
    max(forecast_date) = max(latest) AS ongoing
FROM (
    SELECT *, max(forecast_date) OVER (PARTITION BY location_id) AS latest,
        row_number() OVER (PARTITION BY location_id ORDER BY forecast_date)
        - row_number() OVER (PARTITION BY location_id, bad ORDER BY forecast_date) AS run
    FROM days
)
WHERE bad GROUP BY location_id, run HAVING count(*) >= 3
"""

WINDOWED_LOG = f"""(
    SELECT *, time_bucket(granularity::INTERVAL, scored_at) AS window_start, predicted_mw - actual_mw AS miss
    FROM (SELECT *, unnest(['5 minutes', '1 day']) AS granularity FROM {INFERENCE_LOG})
)"""

REGRESSION_PROFILE = f"""
SELECT location_id, model_version, granularity, window_start, count(*) AS row_count, count(miss) AS pairs,
    avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse,
    if(count(DISTINCT actual_mw + 0 * miss) > 1, 1 - avg(miss * miss) / var_pop(actual_mw + 0 * miss), NULL) AS r2,
    {mape('predicted_mw', 'actual_mw')} AS mape
FROM {WINDOWED_LOG} GROUP BY ALL
"""

WINDOW_DRIFT = f"""
WITH observed AS (
    SELECT location_id, granularity, window_start, unnest(['predicted_mw', 'actual_mw']) AS column_name,
        unnest([predicted_mw, actual_mw]) AS value
    FROM {WINDOWED_LOG}
),
bins AS (
    SELECT location_id, granularity, column_name, window_start, bin, avg(value) AS mean,
        greatest(avg((own_bin = bin)::INT), 0.0001) AS p, avg((own_bin <= bin)::INT) AS cumulative
    FROM (
        SELECT *, least(greatest(floor((value - 10000) / 2000), 0), 19) AS own_bin, unnest(range(20)) AS bin
        FROM observed WHERE value IS NOT NULL
    )
    GROUP BY ALL
)
SELECT location_id, granularity, column_name, window_start, previous_start, max(shift) AS mean_change,
    max(gap) AS ks, sum((p - q) * ln(p / q)) AS psi
FROM (
    SELECT *, lag(window_start) OVER w AS previous_start, mean - lag(mean) OVER w AS shift, lag(p) OVER w AS q,
        abs(cumulative - lag(cumulative) OVER w) AS gap
    FROM bins WINDOW w AS (PARTITION BY location_id, granularity, column_name, bin ORDER BY window_start)
)
WHERE previous_start IS NOT NULL GROUP BY ALL
"""

MODEL_VS_BENCHMARK = f"""
SELECT *, 1 - mape / nullif(tso_mape, 0) AS skill
FROM (
    SELECT location_id, model_version, min(forecast_date) AS first_date, max(forecast_date) AS last_date,
        count(*) AS days_served, count(*) FILTER (mape < tso_mape) AS days_won
    FROM (SELECT location_id, model_version, forecast_date, {MAPE_AGGREGATES} FROM {INFERENCE_LOG} GROUP BY ALL) GROUP BY ALL
) JOIN (SELECT location_id, model_version, {MAPE_AGGREGATES} FROM {INFERENCE_LOG} GROUP BY ALL) USING (location_id, model_version)
"""

ERROR_BY_CALENDAR = f"""
SELECT location_id, slice_name, slice_value, count(*) AS hours, {MAPE_AGGREGATES}, avg(predicted_mw - actual_mw) AS bias_mw
FROM {with_calendar(INFERENCE_LOG, 'target_hour')} UNPIVOT (slice_value FOR slice_name IN (hour_of_day, day_of_week, is_holiday))
GROUP BY ALL
"""

PEAK_ACCURACY = f"""
SELECT location_id, forecast_date, count(DISTINCT target_hour) AS hours,
    max(predicted_mw) AS predicted_peak_mw, max(actual_mw) AS actual_peak_mw,
    first(target_hour ORDER BY predicted_mw DESC, target_hour) AS predicted_peak_hour,
    first(target_hour ORDER BY actual_mw DESC, target_hour) AS actual_peak_hour,
    100 * (max(predicted_mw) - max(actual_mw)) / nullif(abs(max(actual_mw)), 0) AS peak_error_pct
FROM {INFERENCE_LOG} WHERE predicted_mw IS NOT NULL AND actual_mw IS NOT NULL GROUP BY ALL
"""

FORECAST_INTERVALS = f"""
SELECT location_id, target_hour, predicted_mw, predicted_mw * edges[1] AS low_mw, predicted_mw * edges[2] AS high_mw
FROM (FROM {FORECASTS} ANTI JOIN inference_log USING (location_id, forecast_date)) LEFT JOIN (
    SELECT location_id, quantile_cont(actual_mw / predicted_mw, [0.1, 0.9]) AS edges
    FROM {INFERENCE_LOG} WHERE predicted_mw > 0 AND actual_mw > 0 GROUP BY ALL
) USING (location_id)
"""

# Exact hourly errors, used to validate the approximate quantile query.
HOURLY_ERRORS = f"""
SELECT * FROM (
    SELECT forecast_date, {error('predicted_mw', 'actual_mw')} AS model, {error('tso_forecast_mw', 'actual_mw')} AS tso
    FROM {INFERENCE_LOG}
) UNPIVOT (value FOR forecaster IN (model, tso))
"""
