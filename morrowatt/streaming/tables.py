"""Output and state tables written only by the streaming jobs."""

from __future__ import annotations

from morrowatt.settings import FeatureSettings
from morrowatt.sources.tables import HOUR_KEY, TARGET_KEY, Table

_HOUR_KEY_SCHEMA = "location_id bigint, ts timestamp_ntz"
_FORECAST_SCHEMA = "location_id bigint, forecast_date date, target_hour timestamp_ntz, model_version string, predicted_mw double"

# Running totals per reading timestamp. Each row stores the last applied batch id, which makes replays idempotent.
READING_COUNTS = Table(
    "demand_reading_counts",
    f"{_HOUR_KEY_SCHEMA}, demand_rows bigint, demand_nulls bigint, out_of_range bigint, batch_id bigint",
    key=HOUR_KEY,
    day_of="ts",
)

QUALITY_COUNTERS = Table(
    "quality_counters",
    "location_id bigint, utc_date date, row_count bigint, null_rows bigint, out_of_range bigint, "
    "duplicate_rows bigint, passed boolean",
    key=("location_id", "utc_date"),
    day_of="utc_date",
)
DEMAND_FEATURE_GRIDS = Table(
    "demand_feature_grids",
    "location_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz",
)
ANSWERED_REQUESTS = Table(
    "answered_requests",
    f"request_id bigint, {_HOUR_KEY_SCHEMA}, feature_ts timestamp_ntz, model_version string, predicted_mw double, "
    "requested_at timestamp_ntz, caller string",
    key=("request_id",),
    day_of="requested_at",
)
FORECAST_PAIR_STATE = Table(
    "forecast_pair_halves",
    f"{_FORECAST_SCHEMA}, actual_mw double, tso_forecast_mw double, ingest_id bigint, forecast_batch bigint",
    key=TARGET_KEY,
    day_of="target_hour",
)
FORECAST_PAIRS = Table(
    "forecast_pairs",
    f"{_FORECAST_SCHEMA}, actual_mw double, tso_forecast_mw double, abs_pct_error double",
    key=TARGET_KEY,
    day_of="target_hour",
)
ACCURACY_WINDOWS = Table(
    "accuracy_windows",
    "granularity string, window_start timestamp_ntz, row_count bigint, mae double, rmse double, mape double, "
    "tso_mape double",
    key=("granularity", "window_start"),
)
DAILY_ERRORS = Table(
    "daily_errors",
    "location_id bigint, forecast_date date, mape double",
    key=("location_id", "forecast_date"),
    day_of="forecast_date",
)
DEGRADATION_STREAKS = Table(
    "degradation_streaks",
    "location_id bigint, latest_date date, baseline_mape double, streak int, needs_retrain boolean",
    key=("location_id",),
)


def demand_feature_table(settings: FeatureSettings) -> Table:
    feature_schema = ", ".join(f"{name} double" for name in settings.demand_columns)
    return Table(
        "demand_features",
        f"{_HOUR_KEY_SCHEMA}, {feature_schema}",
        key=HOUR_KEY,
        day_of="ts",
    )
