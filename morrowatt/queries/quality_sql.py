"""DuckDB SQL for the data quality gate and diagnostic reports."""

from morrowatt.queries.snapshot_sql import (
    ACTUALS,
    BRONZE_DEMAND,
    BRONZE_WEATHER,
    WEATHER,
    actuals,
)


def _evaluate_rules(gate_dates_sql: str, window_days: int) -> str:
    """Build SQL that evaluates every rule for each ``location_id`` and ``gate_date`` in ``gate_dates_sql``."""
    join_clause = f"ON r.location_id = g.location_id AND r.ts::DATE BETWEEN gate_date - {window_days - 1} AND gate_date"
    return f"""(
        WITH gates AS ({gate_dates_sql}),
        demand AS (SELECT g.*, ts, demand_mw FROM gates g LEFT JOIN {BRONZE_DEMAND} r {join_clause}),
        weather AS (SELECT g.*, ts, city, temp_c FROM gates g LEFT JOIN {BRONZE_WEATHER} r {join_clause}),
        observed AS (
            SELECT location_id, gate_date, 'demand_not_empty' AS rule_name, count(ts)::DOUBLE AS observed
                FROM demand GROUP BY 1, 2
            UNION ALL SELECT location_id, gate_date, 'weather_not_empty', count(ts) FROM weather GROUP BY 1, 2
            UNION ALL SELECT location_id, gate_date, 'demand_null_fraction', (count(*) - count(demand_mw)) / count(*)
                FROM demand WHERE ts IS NOT NULL GROUP BY 1, 2
            UNION ALL SELECT location_id, gate_date, 'weather_null_fraction', (count(*) - count(temp_c)) / count(*)
                FROM weather WHERE ts IS NOT NULL GROUP BY 1, 2
            UNION ALL SELECT location_id, gate_date, 'demand_range',
                count(*) FILTER (demand_mw < 10000 OR demand_mw > 50000) FROM demand WHERE ts IS NOT NULL GROUP BY 1, 2
            UNION ALL SELECT location_id, gate_date, 'demand_duplicates', count(*) - count(DISTINCT ts)
                FROM demand WHERE ts IS NOT NULL GROUP BY 1, 2
            UNION ALL SELECT location_id, gate_date, 'demand_complete_days', count(*) FILTER (n < 24) FROM (
                SELECT location_id, gate_date, ts::DATE, count(*) AS n FROM demand WHERE ts IS NOT NULL GROUP BY ALL
            ) GROUP BY 1, 2
            UNION ALL SELECT location_id, gate_date, 'weather_city_coverage', count(*) FILTER (n < 5) FROM (
                SELECT location_id, gate_date, ts, count(DISTINCT city) AS n
                FROM weather WHERE ts IS NOT NULL GROUP BY ALL
            ) GROUP BY 1, 2
        )
        SELECT *, CASE
            WHEN rule_name LIKE '%not_empty' THEN observed > 0
            WHEN rule_name LIKE '%null_fraction' THEN observed <= 0.02
            ELSE observed = 0
        END AS passed
        FROM observed
    )"""


_CURRENT_GATE_DATES = (
    "SELECT location_id, DATE '2018-03-31' AS gate_date FROM locations"
)
_HISTORICAL_GATE_DATES = """
SELECT location_id, unnest(generate_series(min(ts)::DATE, DATE '2018-03-31', INTERVAL 1 DAY))::DATE AS gate_date
FROM bronze_demand GROUP BY location_id
"""
_FAILED_RULES = "coalesce(string_agg(rule_name, ',' ORDER BY rule_name) FILTER (NOT r.passed), '') AS failed_rules"

DAILY_RULE_RESULTS = (
    f"SELECT * EXCLUDE (gate_date) FROM {_evaluate_rules(_CURRENT_GATE_DATES, 7)}"
)

# Omits the report column, which is free-form text.
TRAINING_VERDICTS = f"""
SELECT location_id, bool_and(r.passed) AS passed, (count(*) FILTER (NOT r.passed))::INT AS issues, {_FAILED_RULES},
    coalesce(any_value(short_days), '') AS short_days
FROM {_evaluate_rules(_CURRENT_GATE_DATES, 30)} r LEFT JOIN (
    SELECT location_id, string_agg(day::TEXT, ',' ORDER BY day) AS short_days
    FROM (SELECT location_id, ts::DATE AS day, count(*) AS n FROM bronze_demand GROUP BY ALL)
    WHERE n < 24 AND day BETWEEN DATE '2018-03-02' AND DATE '2018-03-31' GROUP BY ALL
) USING (location_id)
GROUP BY location_id
"""

GATE_HISTORY = f"""
SELECT location_id, gate_date,
    (max(observed) FILTER (rule_name = 'demand_not_empty'))::BIGINT AS demand_rows,
    (max(observed) FILTER (rule_name = 'weather_not_empty'))::BIGINT AS weather_rows,
    bool_and(r.passed) AS passed, {_FAILED_RULES}
FROM {_evaluate_rules(_HISTORICAL_GATE_DATES, 7)} r GROUP BY location_id, gate_date
"""

STRICT_COMPLETENESS = """
WITH hours AS (
    SELECT location_id, unnest(range(TIMESTAMP '2018-03-25', TIMESTAMP '2018-04-02', INTERVAL 1 HOUR)) AS ts
    FROM locations
),
days AS (
    SELECT location_id, ts::DATE AS day, count(*) FILTER (demand_rows IS NULL) AS no_demand,
        count(*) FILTER (coalesce(cities, 0) < 5) AS short
    FROM hours
    LEFT JOIN (SELECT location_id, ts, count(*) AS demand_rows FROM bronze_demand GROUP BY ALL) USING (location_id, ts)
    LEFT JOIN (SELECT location_id, ts, count(DISTINCT city) AS cities FROM bronze_weather GROUP BY ALL)
        USING (location_id, ts)
    GROUP BY ALL
)
SELECT *, missing_demand_hours + absent_days + short_weather_hours + short_tomorrow_hours = 0 AS passed
FROM (
    SELECT location_id, (sum(no_demand) FILTER (day < DATE '2018-04-01'))::BIGINT AS missing_demand_hours,
        count(*) FILTER (day < DATE '2018-04-01' AND no_demand = 24) AS absent_days,
        (sum(short) FILTER (day < DATE '2018-04-01'))::BIGINT AS short_weather_hours,
        (sum(short) FILTER (day = DATE '2018-04-01'))::BIGINT AS short_tomorrow_hours
    FROM days GROUP BY ALL
)
"""

TIMELINE_GAPS = """
WITH missing AS (
    SELECT location_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM bronze_demand GROUP BY location_id
    EXCEPT SELECT location_id, ts FROM bronze_demand
)
SELECT location_id, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS missing_hours
FROM (SELECT *, ts - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY ts)) AS run FROM missing)
GROUP BY location_id, run
"""

STUCK_RUNS = f"""
WITH RECURSIVE readings AS {ACTUALS},
runs AS (
    SELECT location_id, ts AS first_ts, ts, demand_mw FROM readings a WHERE demand_mw IS NOT NULL AND NOT EXISTS (
        FROM readings b
        WHERE b.location_id = a.location_id AND b.ts = a.ts - INTERVAL 1 HOUR AND b.demand_mw = a.demand_mw
    )
    UNION ALL
    SELECT location_id, first_ts, ts, demand_mw
    FROM (SELECT * REPLACE (ts + INTERVAL 1 HOUR AS ts) FROM runs) JOIN readings USING (location_id, ts, demand_mw)
)
SELECT location_id, first_ts, max(ts) AS last_ts, count(*) AS hours, demand_mw
FROM runs GROUP BY ALL HAVING count(*) >= 6
"""

_DEADLINE = "(ts::DATE + INTERVAL 29 HOUR)"

DEMAND_TIMELINESS = f"""
SELECT location_id, count(*) AS hours, count(*) - count(used.ingest_id) AS late_hours,
    max(date_sub('hour', {_DEADLINE}, arrived)) FILTER (used.ingest_id IS NULL) AS worst_delay_hours,
    count(used.ingest_id) FILTER (used.demand_mw IS DISTINCT FROM latest.demand_mw) AS revised_hours,
    max(abs(latest.demand_mw - used.demand_mw)) AS largest_revision_mw
FROM (SELECT location_id, ts, min(ingested_at) AS arrived FROM bronze_demand GROUP BY ALL)
JOIN {ACTUALS} latest USING (location_id, ts)
LEFT JOIN {actuals(f'(FROM {BRONZE_DEMAND} WHERE ingested_at < {_DEADLINE})')} used USING (location_id, ts)
GROUP BY location_id
"""

CITY_AVAILABILITY = f"""
WITH reports AS (
    SELECT location_id, city, ts, avg(temp_c) AS own_c, 1 AS reported
    FROM {BRONZE_WEATHER} WHERE city IS NOT NULL GROUP BY location_id, city, ts
),
entries AS (
    SELECT location_id, city, reported, own_c - temp_c AS offset_c,
        count(reported) OVER (PARTITION BY location_id, city ORDER BY ts) AS run
    FROM (SELECT DISTINCT location_id, city FROM reports)
    JOIN {WEATHER} USING (location_id) LEFT JOIN reports USING (location_id, city, ts)
)
SELECT location_id, city, count(reported) AS reported_hours, count(*) - count(reported) AS missed_hours,
    max(outage) AS longest_outage, avg(offset_c) AS temp_offset_c
FROM (SELECT *, count(*) FILTER (reported IS NULL) OVER (PARTITION BY location_id, city, run) AS outage FROM entries)
GROUP BY ALL
"""

# Exact counts, used to validate the approximate coverage query.
EXACT_WEATHER_COVERAGE = f"""
SELECT ts::DATE AS utc_date, count(*) AS row_count, count(*) - count(temp_c) AS null_temps,
    count(DISTINCT location_id) AS location_count,
    count(DISTINCT (location_id, city)) FILTER (city IS NOT NULL) AS station_count,
    count(DISTINCT (location_id, city, ts)) FILTER (city IS NOT NULL) AS station_hours
FROM {BRONZE_WEATHER} GROUP BY ALL
"""
