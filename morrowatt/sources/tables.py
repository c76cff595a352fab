"""Table definitions for the batch jobs: schemas, keys and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, DoubleType, StructType

from morrowatt.functions.trees import TREES_TYPE
from morrowatt.settings import CALENDAR_FEATURES, WEATHER_MEASURES, FeatureSettings


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``key`` is the unique key, if the table has one. ``day_of`` names the column whose UTC date partitions the table,
    and ``split_by`` lists the subpartition columns. Files are sorted by ``order``, falling back to ``key``.
    Writers may omit the ``optional`` columns. ``day_by_day`` marks tables written one day at a time, which need no
    shuffle by day.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    day_of: str | None = None
    split_by: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    day_by_day: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, replacing NaN with null."""
        missing = set(self.optional) - set(df.columns) if self.optional else set()
        expressions = []
        for field in self.schema:
            expr = f"CAST({'NULL' if field.name in missing else field.name} AS {field.dataType.simpleString()})"
            expr = f"nanvl({expr}, NULL)" if field.dataType == DoubleType() else expr
            expressions.append(f"{expr} AS {field.name}")
        return df.selectExpr(expressions)

    def of_rows(self, spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
        """Create a small DataFrame from literals, which avoids starting a Python worker."""
        structs = [
            struct(
                *(
                    lit(value).cast(field.dataType).alias(field.name)
                    for value, field in zip(row, self.schema)
                )
            )
            for row in rows
        ]
        struct_array = array(*structs).cast(ArrayType(self.schema))
        return (
            spark.range(1, numPartitions=1)
            .select(inline(struct_array))
            .limit(len(rows))
        )


HOUR_KEY = ("location_id", "ts")
TARGET_KEY = ("location_id", "target_hour")
VERSION_KEY = ("location_id", "model_version")

PARAMS_TYPE = "struct<n_estimators: int, num_leaves: int, learning_rate: double, min_child_samples: int>"
TRIALS_TYPE = f"array<struct<trial_no: int, params: {PARAMS_TYPE}, val_mape: double>>"
TAGS_TYPE = "struct<git_sha: string, branch: string, job_run_id: string, holdout_mape: string, tso_holdout_mape: string>"

_HOUR_KEY_DDL = "location_id bigint, ts timestamp_ntz"
_DEMAND_DDL = "demand_mw double, tso_forecast_mw double"
_WEATHER_DDL = ", ".join(f"{measure} double" for measure in WEATHER_MEASURES)
_INGEST_METADATA_DDL = "ingest_id bigint, ingested_at timestamp_ntz"
_FORECAST_DDL = (
    "location_id bigint, forecast_date date, target_hour timestamp_ntz, predicted_mw double, "
    "forecast_created_at timestamp_ntz, model_version string"
)

LOCATIONS = Table(
    "locations",
    "location_id bigint, location_name string, country_code string, time_zone string",
    key=("location_id",),
)
HOLIDAYS = Table(
    "holiday_calendar", "country_code string, holiday_date date, holiday_name string"
)

RAW_DEMAND = Table(
    "raw_demand",
    "line_id bigint, location_id bigint, time_iso string, total_load_actual string, total_load_forecast string, "
    "remark string",
    optional=("remark",),
)
RAW_WEATHER = Table(
    "raw_weather",
    "line_id bigint, location_id bigint, dt_iso string, city_name string, temp_k string, humidity string, "
    "wind_speed string, clouds_all string, sky string",
    optional=("sky",),
)
REJECTED_DEMAND = Table(
    "rejected_demand", RAW_DEMAND.ddl, key=("location_id", "line_id")
)
REJECTED_WEATHER = Table(
    "rejected_weather", RAW_WEATHER.ddl, key=("location_id", "line_id")
)

SOURCE_DEMAND = Table(
    "source_demand",
    f"{_HOUR_KEY_DDL}, {_DEMAND_DDL}, line_id bigint, {_INGEST_METADATA_DDL}",
    key=HOUR_KEY,
    day_of="ts",
    optional=("line_id", "ingest_id", "ingested_at"),
)
SOURCE_WEATHER = Table(
    "source_weather",
    f"{_HOUR_KEY_DDL}, city string, {_WEATHER_DDL}, {_INGEST_METADATA_DDL}",
    key=(*HOUR_KEY, "city"),
    day_of="ts",
    optional=("ingest_id", "ingested_at"),
)

LOAD_CURSOR = Table("load_cursor", "last_released_day date, forecast_due boolean")
BRONZE_DEMAND = Table(
    "bronze_demand",
    f"{_HOUR_KEY_DDL}, {_DEMAND_DDL}, {_INGEST_METADATA_DDL}",
    day_of="ts",
    order=HOUR_KEY,
)
BRONZE_WEATHER = Table(
    "bronze_weather",
    f"{_HOUR_KEY_DDL}, city string, {_WEATHER_DDL}, {_INGEST_METADATA_DDL}",
    day_of="ts",
    order=HOUR_KEY,
)
# Bronze rows from streaming ingestion. Each micro-batch writes its own partitions, which a replay overwrites.
STREAMED_DEMAND, STREAMED_WEATHER = (
    replace(
        bronze,
        name=f"{bronze.name}_streamed",
        ddl=f"{bronze.ddl}, batch string",
        split_by=("batch",),
    )
    for bronze in (BRONZE_DEMAND, BRONZE_WEATHER)
)
# Digests of bronze data per location and day: the current one, and the one silver and features were last built from.
BRONZE_LEDGER = Table(
    "bronze_ledger",
    "feed string, location_id bigint, utc_date date, files string, first_ts timestamp_ntz, digest bigint, "
    "built_digest bigint",
    key=("feed", "location_id", "utc_date"),
)

SILVER_DEMAND = Table(
    "silver_demand",
    f"{_HOUR_KEY_DDL}, {_DEMAND_DDL}, ingest_id bigint",
    key=HOUR_KEY,
    day_of="ts",
)
SILVER_WEATHER = Table(
    "silver_weather",
    f"{_HOUR_KEY_DDL}, {_WEATHER_DDL}, readings bigint, city_count bigint",
    key=HOUR_KEY,
    day_of="ts",
)

# ``basis`` is a hash of the locale, holidays and settings used for a grid's rows; it is null for inactive grids.
FEATURE_GRIDS = Table(
    "feature_grids",
    "location_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, basis bigint, refresh_no bigint",
    key=("location_id", "first_ts"),
    optional=("basis", "refresh_no"),
)

GATE_VERDICTS = Table(
    "gate_verdicts",
    "gate_date date, window_days int, location_id bigint, passed boolean, issues int, failed_rules string, "
    "short_days string, report string",
    key=("gate_date", "window_days", "location_id"),
    day_of="gate_date",
)

MODEL_VERSIONS = Table(
    "model_versions",
    f"location_id bigint, model_version string, run_id string, created_at timestamp_ntz, tags {TAGS_TYPE}, "
    f"trees {TREES_TYPE}, features array<string>",
    key=VERSION_KEY,
    optional=("features",),
)
MODEL_ALIASES = Table(
    "model_aliases",
    "alias_event_id bigint, location_id bigint, alias_name string, model_version string, set_at timestamp_ntz",
)
TUNING_TRIALS = Table(
    "tuning_trials",
    f"trial_id bigint, location_id bigint, run_id string, trial_no int, params {PARAMS_TYPE}, val_mape double, "
    "finished_at timestamp_ntz",
)
TRAINING_RUNS = Table(
    "training_runs",
    "trained_on date, run_id string, finished_at timestamp_ntz, location_id bigint, status string, "
    "cutoff timestamp_ntz, train_rows bigint, model_version string, challenger_mape double, champion_mape double, "
    f"tso_mape double, naive_mape double, promoted boolean, trials {TRIALS_TYPE}, features array<string>, "
    f"trees {TREES_TYPE}, settings string",
    key=("run_id", "location_id"),
    day_of="trained_on",
)
EVALUATION_HISTORY = Table(
    "evaluation_history",
    "location_id bigint, model_version string, run_id string, git_sha string, branch string, job_run_id string, "
    "holdout_mape double, tso_holdout_mape double, trials bigint, best_val_mape double, "
    "first_promoted_at timestamp_ntz, is_champion boolean",
    key=VERSION_KEY,
)
LOCATION_MODELS = Table(
    "location_models",
    f"location_id bigint, train_rows bigint, features array<string>, trees {TREES_TYPE}",
    key=("location_id",),
)
SKIPPED_LOCATIONS = Table(
    "skipped_locations", "location_id bigint, train_rows bigint", key=("location_id",)
)
SHARED_VERSIONS = Table(
    "shared_model_versions",
    "model_version string, created_at timestamp_ntz, features array<string>, holdout_mape double, model_path string, "
    "tso_holdout_mape double, git_sha string, branch string, job_run_id string, settings string",
    key=("model_version",),
)
SHARED_ALIASES = Table(
    "shared_model_aliases",
    "alias_event_id bigint, alias_name string, model_version string, set_at timestamp_ntz",
)
SHARED_TRIALS = Table(
    "shared_model_trials",
    "trial_no int, n_estimators int, num_leaves int, learning_rate double, min_child_samples int, val_mape double, "
    "is_best boolean, fit_rows bigint, validation_rows bigint, naive_mape double, trees_grown int, "
    "model_version string",
    key=("model_version", "trial_no"),
)

FORECASTS = Table(
    "demand_forecasts", _FORECAST_DDL, key=TARGET_KEY, day_of="forecast_date"
)
FORECAST_REPORTS = Table(
    "forecast_reports",
    "forecast_date date, location_id bigint, model_version string, peak_mw double",
    key=("forecast_date", "location_id"),
    day_of="forecast_date",
)
REQUESTS = Table(
    "forecast_requests",
    f"request_id bigint, {_HOUR_KEY_DDL}, requested_at timestamp_ntz, caller string",
)

INFERENCE_LOG = Table(
    "inference_log",
    f"{_FORECAST_DDL}, actual_mw double, tso_forecast_mw double, abs_pct_error double, scored_at timestamp_ntz, "
    "batch string",
    day_of="scored_at",
    optional=("abs_pct_error", "batch"),
)
# The next two tables pre-aggregate the inference log by day, so only changed days need to be read.
LOGGED_DAYS = Table(
    "logged_days",
    "scored_on date, batch string, location_id bigint, forecast_date date, model_version string, hours bigint, "
    "last_hour timestamp_ntz, error_sum double, error_count bigint, tso_error_sum double, tso_error_count bigint",
)
WINDOW_HISTOGRAMS = Table(
    "window_histograms",
    "location_id bigint, column_name string, granularity string, window_start timestamp_ntz, mean double, "
    "shares array<double>",
)
DAILY_METRICS = Table(
    "daily_metrics",
    "location_id bigint, forecast_date date, mape double, tso_mape double, hours bigint, model_version string",
)
PROFILE_METRICS = Table(
    "profile_metrics",
    "location_id bigint, model_version string, granularity string, window_start timestamp_ntz, row_count bigint, "
    "pairs bigint, mae double, mse double, rmse double, r2 double, mape double",
)
DRIFT_METRICS = Table(
    "drift_metrics",
    "location_id bigint, granularity string, column_name string, window_start timestamp_ntz, "
    "previous_start timestamp_ntz, mean_change double, ks double, psi double",
)
RETRAIN_SIGNALS = Table(
    "retrain_signals",
    "location_id bigint, recent_days int, lowest_mape double, baseline_mape double, needs_retrain boolean, "
    "latest_mape double",
)
DAILY_RUNS = Table(
    "daily_runs",
    "run_date date, location_id bigint, status string, model_version string, peak_mw double, logged_rows bigint, "
    "latest_mape double, needs_retrain boolean",
    key=("run_date", "location_id"),
    day_of="run_date",
    optional=(
        "model_version",
        "peak_mw",
        "logged_rows",
        "latest_mape",
        "needs_retrain",
    ),
)


def feature_table(settings: FeatureSettings) -> Table:
    """Define the table of features per location and hour, with the date of the run that first wrote each row."""
    return Table(
        "features",
        f"{_HOUR_KEY_DDL}, {_feature_ddl(settings)}, first_written date",
        key=HOUR_KEY,
        day_of="ts",
    )


def feature_change_table(settings: FeatureSettings) -> Table:
    """Define the change log of feature rows inserted or updated by each refresh."""
    return Table(
        "feature_changes",
        f"{_HOUR_KEY_DDL}, change_type string, changed_features string, {_feature_ddl(settings)}, refreshed_on date, "
        "refresh_no bigint",
        key=("refresh_no", *HOUR_KEY),
        day_of="refreshed_on",
        day_by_day=True,
    )


def result_tables(settings: FeatureSettings) -> list[Table]:
    """Return the tables intended for downstream consumers, excluding internal job state."""
    return [
        *(
            LOCATIONS,
            HOLIDAYS,
            BRONZE_DEMAND,
            BRONZE_WEATHER,
            GATE_VERDICTS,
            SILVER_DEMAND,
            SILVER_WEATHER,
        ),
        *(
            feature_table(settings),
            feature_change_table(settings),
            FORECASTS,
            DAILY_RUNS,
        ),
        *(
            MODEL_VERSIONS,
            MODEL_ALIASES,
            TUNING_TRIALS,
            EVALUATION_HISTORY,
            SHARED_VERSIONS,
            SHARED_ALIASES,
        ),
        *(
            INFERENCE_LOG,
            DAILY_METRICS,
            PROFILE_METRICS,
            DRIFT_METRICS,
            RETRAIN_SIGNALS,
        ),
    ]


def _feature_ddl(settings: FeatureSettings) -> str:
    return ", ".join(
        f"{name} {'int' if name in CALENDAR_FEATURES else 'double'}"
        for name in settings.columns
    )
