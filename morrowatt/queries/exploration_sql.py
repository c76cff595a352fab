"""DuckDB reference SQL for the exploration reports."""

from morrowatt.queries.snapshot_sql import ACTUALS, WEATHER, error, mape, with_calendar

DEMAND_SUMMARY = f"""
SELECT location_id, count(demand_mw) AS value_count, avg(demand_mw) AS mean_mw, stddev_samp(demand_mw) AS std_mw,
    min(demand_mw) AS min_mw, quantile_cont(demand_mw, 0.25) AS q1_mw, quantile_cont(demand_mw, 0.5) AS median_mw,
    quantile_cont(demand_mw, 0.75) AS q3_mw, max(demand_mw) AS max_mw
FROM {ACTUALS} GROUP BY ALL
"""

BENCHMARK_ERROR = f"""
SELECT location_id, count(miss) AS scored_hours, avg(miss) AS tso_mape,
    count(miss) FILTER (ts > cutoff) AS holdout_hours, avg(miss) FILTER (ts > cutoff) AS holdout_tso_mape
FROM (
    SELECT *, {error('tso_forecast_mw', 'demand_mw')} AS miss,
        max(ts) FILTER (demand_mw IS NOT NULL) OVER (PARTITION BY location_id) - INTERVAL 336 HOUR AS cutoff
    FROM {ACTUALS}
)
GROUP BY ALL
"""

DAILY_MEAN_DEMAND = f"""
SELECT location_id, utc_date, count(demand_mw) AS value_count, avg(demand_mw) AS mean_mw
FROM (
    SELECT location_id, unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS utc_date
    FROM bronze_demand GROUP BY location_id
) LEFT JOIN (SELECT *, ts::DATE AS utc_date FROM {ACTUALS}) USING (location_id, utc_date)
GROUP BY ALL
"""

HOURLY_PROFILE = f"""
SELECT location_id, hour_of_day,
    avg(demand_mw) FILTER (is_weekend = 0) AS weekday_mw, avg(demand_mw) FILTER (is_weekend = 1) AS weekend_mw
FROM {with_calendar(ACTUALS, 'ts')} WHERE demand_mw IS NOT NULL GROUP BY ALL
"""

LAG_AUTOCORRELATION = f"""
WITH pairs AS (
    SELECT a.location_id, lag_hours, a.demand_mw + 0 * b.demand_mw AS later, b.demand_mw + 0 * a.demand_mw AS earlier
    FROM (SELECT *, unnest([24, 48, 168]) AS lag_hours FROM {ACTUALS}) a
    LEFT JOIN {ACTUALS} b ON b.location_id = a.location_id AND b.ts = a.ts - to_hours(lag_hours)
)
SELECT location_id, lag_hours, count(later) AS pairs,
    if(count(DISTINCT later) > 1 AND count(DISTINCT earlier) > 1, corr(later, earlier), NULL) AS correlation
FROM pairs GROUP BY ALL
"""

TEMPERATURE_RESPONSE = f"""
SELECT location_id, floor(round(temp_c, 6))::BIGINT AS temp_bin, count(*) AS hours,
    avg(demand_mw) AS mean_mw, min(demand_mw) AS min_mw, max(demand_mw) AS max_mw
FROM {ACTUALS} JOIN {WEATHER} USING (location_id, ts)
WHERE demand_mw IS NOT NULL AND temp_c IS NOT NULL GROUP BY ALL
"""

NAIVE_BACKTEST = f"""
WITH actuals AS {ACTUALS}
SELECT a.location_id, a.ts::DATE AS utc_date, count(*) AS hours, {mape('d.demand_mw', 'a.demand_mw')} AS mape_24h,
    {mape('w.demand_mw', 'a.demand_mw')} AS mape_168h, {mape('a.tso_forecast_mw', 'a.demand_mw')} AS tso_mape
FROM actuals a
LEFT JOIN actuals d ON d.location_id = a.location_id AND d.ts = a.ts - INTERVAL 24 HOUR
LEFT JOIN actuals w ON w.location_id = a.location_id AND w.ts = a.ts - INTERVAL 168 HOUR
WHERE a.demand_mw IS NOT NULL GROUP BY ALL
"""
