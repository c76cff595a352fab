"""DuckDB SQL fragments shared by the statements that the queries are tested against.

These statements favour the obvious over the fast. They expect each snapshot table as a view of the same name.
"""

MEASURES = ("temp_c", "humidity", "wind_speed", "clouds_all")


def format_columns(
    template: str, names: tuple = MEASURES, separator: str = ", "
) -> str:
    return separator.join(template.format(name) for name in names)


def nan_to_null(table: str, *columns: str) -> str:
    """NaN is found by its text, since DuckDB may fold ``isnan`` to false on the strength of Parquet statistics."""
    cleaned = format_columns("if({0}::TEXT LIKE '%nan', NULL, {0}) AS {0}", columns)
    return f"(SELECT * REPLACE ({cleaned}) FROM {table})"


def error(forecast: str, actual: str) -> str:
    return f"100 * abs({forecast} - {actual}) / nullif(abs({actual}), 0)"


def mape(forecast: str, actual: str) -> str:
    return f"avg({error(forecast, actual)})"


def number(text: str, data_type: str = "DOUBLE") -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast(trim({text}) AS {data_type}), NULL)"


BRONZE_DEMAND = nan_to_null("bronze_demand", "demand_mw", "tso_forecast_mw")
BRONZE_WEATHER = nan_to_null("bronze_weather", *MEASURES)
FORECASTS = nan_to_null("demand_forecasts", "predicted_mw")
INFERENCE_LOG = nan_to_null(
    "inference_log", "predicted_mw", "actual_mw", "tso_forecast_mw"
)
TRIALS = nan_to_null("tuning_trials", "val_mape")
REQUESTS = (
    "(SELECT DISTINCT request_id, location_id, ts, requested_at FROM forecast_requests)"
)


def actuals(bronze: str = BRONZE_DEMAND) -> str:
    return f"""(
        SELECT location_id, ts, demand_mw, tso_forecast_mw, ingest_id FROM {bronze}
        QUALIFY row_number() OVER (PARTITION BY location_id, ts ORDER BY ingest_id DESC) = 1
    )"""


def regional_weather(bronze: str = BRONZE_WEATHER) -> str:
    return f"""(
        SELECT location_id, ts, {format_columns('avg({0}) AS {0}')}, sum(readings)::BIGINT AS readings, count(city) AS city_count
        FROM (SELECT location_id, ts, city, {format_columns('avg({0}) AS {0}')}, count(*) AS readings FROM {bronze} GROUP BY ALL)
        GROUP BY ALL
    )"""


ACTUALS = actuals()
WEATHER = regional_weather()


def with_calendar(rows: str, ts: str) -> str:
    return f"""(
        SELECT r.* EXCLUDE (local, country_code),
            hour(local)::INT AS hour_of_day, (isodow(local) - 1)::INT AS day_of_week, month(local)::INT AS month,
            (isodow(local) >= 6)::INT AS is_weekend,
            (EXISTS (
                FROM holiday_calendar h WHERE h.country_code = r.country_code AND h.holiday_date = r.local::DATE
            ))::INT AS is_holiday
        FROM (
            SELECT r.*, country_code, timezone(coalesce(time_zone, 'Europe/Madrid'), timezone('UTC', {ts})) AS local
            FROM {rows} r LEFT JOIN locations USING (location_id)
        ) r
    )"""
