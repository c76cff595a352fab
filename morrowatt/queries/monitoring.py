"""Monitoring queries over the inference log: accuracy, drift and retraining signals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from morrowatt.operators import accuracy
from morrowatt.operators.inference_log import of_unlogged_days
from morrowatt.plans import monitor
from morrowatt.queries.snapshot import NOW, Snapshot
from morrowatt.settings import DEFAULTS
from morrowatt.sources.tables import (
    DAILY_METRICS,
    DRIFT_METRICS,
    FORECASTS,
    HOLIDAYS,
    INFERENCE_LOG,
    LOCATIONS,
    MODEL_ALIASES,
    MODEL_VERSIONS,
    PROFILE_METRICS,
    RETRAIN_SIGNALS,
    SILVER_DEMAND,
    Table,
)
from morrowatt.sources.warehouse import Warehouse


def backfill_actuals(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Log the forecast days that now have actuals and return the appended hourly rows."""
    return monitor.log_actuals(
        _create_monitoring_sandbox(Snapshot(spark, data_dir)), now
    )


def relog_late_actuals(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Append and return hourly rows for late-arriving actuals or changed values on days already logged."""
    appended_df = monitor.relog_late_actuals(
        _create_monitoring_sandbox(Snapshot(spark, data_dir)), now
    )
    key_columns = ["location_id", "forecast_date", "target_hour"]
    return appended_df.select(
        *key_columns,
        "reason",
        "model_version",
        "predicted_mw",
        "actual_mw",
        "abs_pct_error",
    )


def monitor_job(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Run the monitoring job and return the daily metrics with each location's ``needs_retrain`` flag."""
    warehouse = _create_monitoring_sandbox(
        Snapshot(spark, data_dir), LOCATIONS, MODEL_VERSIONS, MODEL_ALIASES
    )
    monitor.run_monitor(warehouse, now)
    retrain_flags = warehouse.read(RETRAIN_SIGNALS).select(
        "location_id", "needs_retrain"
    )
    return (
        warehouse.read(DAILY_METRICS)
        .join(retrain_flags, "location_id", "left")
        .fillna({"needs_retrain": False})
    )


def retrain_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag locations whose error on each of the latest scored days is well above the champion's training-time error."""
    snapshot = Snapshot(spark, data_dir)
    daily_metrics = accuracy.daily_metrics(snapshot.read(INFERENCE_LOG))
    signal = accuracy.retrain_signal(
        snapshot.read(LOCATIONS),
        daily_metrics,
        snapshot.champions(),
        DEFAULTS.monitoring,
    )
    return signal.drop("latest_mape")


def degradation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past periods of degraded accuracy that lasted long enough to trigger retraining."""
    snapshot = Snapshot(spark, data_dir)
    daily_metrics = accuracy.daily_metrics(snapshot.read(INFERENCE_LOG))
    return accuracy.degradation_episodes(
        daily_metrics, snapshot.read(MODEL_VERSIONS), DEFAULTS.monitoring
    )


def inference_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return regression metrics per location, model version and five-minute or daily scoring window."""
    warehouse = Snapshot(spark, data_dir).sandbox(INFERENCE_LOG)
    monitor.refresh_profile(warehouse)
    return warehouse.read(PROFILE_METRICS)


def inference_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return drift metrics for each location's predictions and actuals over consecutive scoring windows."""
    warehouse = Snapshot(spark, data_dir).sandbox(INFERENCE_LOG)
    monitor.refresh_drift(warehouse)
    return warehouse.read(DRIFT_METRICS)


def model_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each served model version with the grid operator's forecast, overall and per day."""
    return accuracy.model_vs_benchmark(Snapshot(spark, data_dir).read(INFERENCE_LOG))


def error_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error and bias by local hour, day of week and holiday."""
    inputs = map(Snapshot(spark, data_dir).read, (INFERENCE_LOG, LOCATIONS, HOLIDAYS))
    return accuracy.error_by_calendar(*inputs, DEFAULTS.features.default_time_zone)


def daily_peak_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the magnitude and timing of each day's forecast peak with the actual peak."""
    return accuracy.peak_accuracy(Snapshot(spark, data_dir).read(INFERENCE_LOG))


def forecast_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.8
) -> DataFrame:
    """Return unscored forecasts with prediction intervals estimated from each location's historical errors."""
    snapshot = Snapshot(spark, data_dir)
    log_df = snapshot.read(INFERENCE_LOG)
    unscored = of_unlogged_days(snapshot.read(FORECASTS), log_df).select(
        "location_id", "target_hour", "predicted_mw"
    )
    return accuracy.with_intervals(unscored, log_df, coverage)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of hourly model and benchmark errors per day, across all locations."""
    return accuracy.approx_error_quantiles(
        Snapshot(spark, data_dir).read(INFERENCE_LOG)
    )


def _create_monitoring_sandbox(
    snapshot: Snapshot, *read_only_tables: Table
) -> Warehouse:
    return snapshot.sandbox(
        FORECASTS,
        *read_only_tables,
        copies=[INFERENCE_LOG],
        derived={SILVER_DEMAND: snapshot.actuals()},
    )
