"""DuckDB reference SQL for features, lookups and training data."""

from morrowatt.queries.snapshot_sql import (
    ACTUALS,
    BRONZE_DEMAND,
    BRONZE_WEATHER,
    MEASURES,
    REQUESTS,
    WEATHER,
    format_columns,
    regional_weather,
    with_calendar,
)

DEMAND_WEATHER_FEATURES = (
    "lag_24h",
    "lag_48h",
    "lag_168h",
    "rolling_mean_24h",
    "rolling_mean_168h",
    *MEASURES,
)
FEATURE_NAMES = (
    *DEMAND_WEATHER_FEATURES,
    "hour_of_day",
    "day_of_week",
    "month",
    "is_weekend",
    "is_holiday",
)
HORIZON = "2018-04-01 23:00:00"

# Whether a feature differs between the rows aliased ``n`` and ``o``.
VALUE_CHANGED_TEMPLATE = "((n.{0} IS NULL) <> (o.{0} IS NULL) OR coalesce(abs(n.{0} - o.{0}) > 0.000001, false))"


def hourly_spine(demand: str, end_ts: str = HORIZON) -> str:
    return f"""(
        SELECT location_id, unnest(generate_series(min(ts), TIMESTAMP '{end_ts}', INTERVAL 1 HOUR)) AS ts
        FROM {demand} GROUP BY location_id
    )"""


def demand_features(
    spine: str, demand: str, min_lag: int = 24, usable: str = "true"
) -> str:
    """Build SQL for lags and rolling means by joining each spine row ``s`` to each hour ``d`` in its lookback."""
    return f"""(
        SELECT s.location_id, s.ts, {format_columns('max(demand_mw) FILTER (age = {0}) AS lag_{0}h', (min_lag, 48, 168))},
            if(count(demand_mw) FILTER (age < {min_lag + 24}) >= 19, avg(demand_mw) FILTER (age < {min_lag + 24}), NULL)
                AS rolling_mean_24h,
            if(count(demand_mw) >= 134, avg(demand_mw), NULL) AS rolling_mean_168h
        FROM (SELECT location_id, ts, unnest(range({min_lag}, {min_lag + 168})) AS age FROM {spine}) s
        LEFT JOIN {demand} d ON d.location_id = s.location_id AND d.ts = s.ts - to_hours(age) AND {usable}
        GROUP BY s.location_id, s.ts
    )"""


def with_weather(relation: str, weather: str = WEATHER) -> str:
    return f"(SELECT r.*, {format_columns('w.{0}')} FROM {relation} r LEFT JOIN {weather} w USING (location_id, ts))"


def feature_rows(
    demand: str = ACTUALS, weather: str = WEATHER, end_ts: str = HORIZON
) -> str:
    return with_calendar(
        with_weather(demand_features(hourly_spine(demand, end_ts), demand), weather),
        "ts",
    )


def with_features(keys: str) -> str:
    return f"""(
        SELECT k.*, f.ts AS feature_ts, {format_columns('f.{0}', FEATURE_NAMES)}
        FROM {keys} k ASOF LEFT JOIN {feature_rows()} f ON f.location_id = k.location_id AND k.ts >= f.ts
    )"""


FEATURES = f"SELECT * FROM {feature_rows()}"

NOON_FEATURES = (
    f"SELECT * FROM {demand_features(hourly_spine(ACTUALS), ACTUALS, min_lag=36)}"
)

_DEMAND_BY_ISSUE_DAY = f"""(
    SELECT * FROM (SELECT *, ts::DATE + unnest(range(1, 9))::INT AS issue_day FROM {BRONZE_DEMAND})
    WHERE ingested_at < issue_day + INTERVAL 5 HOUR
    QUALIFY row_number() OVER (PARTITION BY location_id, ts, issue_day ORDER BY ingest_id DESC) = 1
)"""
_POINT_IN_TIME_DEMAND = demand_features(
    hourly_spine(ACTUALS), _DEMAND_BY_ISSUE_DAY, usable="issue_day = s.ts::DATE"
)
_POINT_IN_TIME_WEATHER = regional_weather(
    f"(FROM {BRONZE_WEATHER} WHERE ingested_at < ts::DATE + INTERVAL 5 HOUR)"
)

POINT_IN_TIME_FEATURES = f"""
SELECT n.*, {format_columns(VALUE_CHANGED_TEMPLATE, DEMAND_WEATHER_FEATURES, ' OR ')} AS restated
FROM {with_weather(_POINT_IN_TIME_DEMAND, _POINT_IN_TIME_WEATHER)} n JOIN {feature_rows()} o USING (location_id, ts)
"""

FEATURE_DRIFT = f"""
WITH observed AS (
    SELECT location_id, feature_name, if(ts < TIMESTAMP '2018-03-18', value, NULL) AS base,
        if(ts >= TIMESTAMP '2018-03-18' AND ts < TIMESTAMP '2018-04-01', value, NULL) AS recent
    FROM {feature_rows()} UNPIVOT INCLUDE NULLS (value FOR feature_name IN ({format_columns('{0}', DEMAND_WEATHER_FEATURES)}))
)
SELECT location_id, feature_name, count(base) AS base_count, count(recent) AS recent_count,
    avg(base) AS base_mean, avg(recent) AS recent_mean, max(gap) AS ks
FROM (
    SELECT *, abs(
        count(base) OVER below / nullif(count(base) OVER whole, 0)
        - count(recent) OVER below / nullif(count(recent) OVER whole, 0)
    ) AS gap
    FROM observed
    WINDOW whole AS (PARTITION BY location_id, feature_name),
        below AS (PARTITION BY location_id, feature_name ORDER BY round(coalesce(base, recent), 6))
)
GROUP BY ALL
"""

REQUEST_FEATURES = f"SELECT * EXCLUDE (requested_at) FROM {with_features(REQUESTS)}"

SPLIT_LABELS = f"""
SELECT *, if(ts <= cutoff, 'train', 'holdout') AS split
FROM (
    SELECT * EXCLUDE (ingest_id), max(ts) OVER (PARTITION BY location_id) - INTERVAL 336 HOUR AS cutoff
    FROM {ACTUALS} WHERE demand_mw IS NOT NULL
)
"""

TRAINING_SET = f"""
SELECT location_id, ts, demand_mw, {format_columns('{0}', FEATURE_NAMES)},
    ts > max(ts) OVER (PARTITION BY location_id) - INTERVAL 336 HOUR AS is_validation
FROM {with_features(f'({SPLIT_LABELS})')} WHERE split = 'train' AND lag_168h IS NOT NULL
"""

HOLDOUT = f"SELECT * FROM {with_features(f'({SPLIT_LABELS})')} WHERE split = 'holdout'"
