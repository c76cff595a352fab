"""DuckDB reference SQL for the source, bronze and silver tables."""

from morrowatt.queries.snapshot_sql import ACTUALS, WEATHER, format_columns, number


def _parse_utc_timestamp(column: str) -> str:
    pattern = (
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]([01]\d|2[0-3]):[0-5]\d"
    )
    return f"if(regexp_full_match({column}, '{pattern}'), timezone('UTC', try_cast({column} AS TIMESTAMPTZ)), NULL)"


_DEMAND_LINES = f"""(
    SELECT location_id, {_parse_utc_timestamp('time_iso')} AS ts, {number('total_load_actual')} AS demand_mw,
        {number('total_load_forecast')} AS tso_forecast_mw, line_id
    FROM raw_demand
)"""

_WHITE_SPACE = r"[\s\v\x{85}\pZ]"
_WEATHER_LINES = f"""(
    SELECT location_id, {_parse_utc_timestamp('dt_iso')} AS ts,
        regexp_replace(coalesce(city_name, ''), '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g') AS city,
        {number('temp_k')} - 273.15 AS temp_c, {number('humidity')} AS humidity,
        {number('wind_speed')} AS wind_speed, {number('clouds_all')} AS clouds_all
    FROM raw_weather
)"""

DEDUPLICATED_DEMAND_LINES = f"""
SELECT * FROM {_DEMAND_LINES} WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, ts ORDER BY line_id) = 1
"""

HOURLY_CITY_WEATHER = f"""
SELECT location_id, ts, city, {format_columns('avg({0}) AS {0}')} FROM {_WEATHER_LINES} WHERE ts IS NOT NULL GROUP BY ALL
"""

RAW_FEED_AUDIT = f"""
SELECT location_id, feed, count(*) AS line_count, count(*) - count(ts) AS bad_times,
    count(ts) - count(DISTINCT key) AS repeats, count(DISTINCT key) AS loaded_rows,
    count(ts) FILTER (value IS NULL) AS bad_numbers
FROM (
    SELECT location_id, 'demand' AS feed, ts, ts::TEXT AS key, demand_mw AS value FROM {_DEMAND_LINES}
    UNION ALL SELECT location_id, 'weather', ts, ts::TEXT || city, temp_c FROM {_WEATHER_LINES}
)
GROUP BY ALL
"""

COVERAGE_SUMMARY = f"""
SELECT location_id, count(line_id) AS demand_rows,
    min(ts) FILTER (city IS NULL) AS first_ts, max(ts) FILTER (city IS NULL) AS last_ts,
    count(line_id) - count(demand_mw) AS missing_demand, count(city) AS city_hours,
    count(DISTINCT nullif(city, '')) AS city_count,
    coalesce(string_agg(DISTINCT city, '|' ORDER BY city) FILTER (city <> ''), '') AS cities
FROM (FROM ({DEDUPLICATED_DEMAND_LINES}) UNION ALL BY NAME FROM ({HOURLY_CITY_WEATHER}))
GROUP BY ALL
"""


def bronze_through(today: str) -> str:
    return f"""(
        SELECT location_id, 'demand' AS feed, ts, demand_mw AS value
        FROM ({DEDUPLICATED_DEMAND_LINES}) WHERE ts::DATE <= DATE '{today}'
        UNION ALL SELECT location_id, 'weather', ts, temp_c FROM ({HOURLY_CITY_WEATHER}) WHERE ts::DATE <= DATE '{today}' + 1
    )"""


BRONZE_SPANS = f"""
SELECT location_id, feed, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
    DATE '2017-12-31' AS last_released_day
FROM {bronze_through('2017-12-31')} GROUP BY location_id, feed
"""

SILVER_DEMAND = f"SELECT * EXCLUDE (ingest_id) FROM {ACTUALS}"

SILVER_WEATHER = f"SELECT * EXCLUDE (readings, city_count) FROM {WEATHER}"
