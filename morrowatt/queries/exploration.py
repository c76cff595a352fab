"""Exploratory analysis of demand: distribution, seasonality and baseline forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from morrowatt.operators import exploration
from morrowatt.queries.snapshot import Snapshot
from morrowatt.settings import DEFAULTS
from morrowatt.sources.tables import LOCATIONS

# The same hour yesterday, and the same hour last week.
NAIVE_LAGS_HOURS = (24, 168)


def describe_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles of demand per location."""
    return exploration.describe_demand(Snapshot(spark, data_dir).actuals())


def approx_demand_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate demand quartiles per location and across all locations."""
    return exploration.approx_quartiles(Snapshot(spark, data_dir).actuals())


def benchmark_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grid operator's forecast error per location, over the full history and the holdout period."""
    return exploration.compute_benchmark_error(
        Snapshot(spark, data_dir).actuals(), DEFAULTS.training.holdout_days
    )


def daily_mean_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean demand per location, including days with no data."""
    return exploration.compute_daily_means(Snapshot(spark, data_dir).actuals())


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weekday and weekend demand per location and local hour."""
    snapshot = Snapshot(spark, data_dir)
    return exploration.compute_hourly_profile(
        snapshot.actuals(),
        snapshot.read(LOCATIONS),
        DEFAULTS.features.default_time_zone,
    )


def lag_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of demand at each feature lag, per location."""
    return exploration.compute_lag_autocorrelation(
        Snapshot(spark, data_dir).actuals(), DEFAULTS.features.lags_hours
    )


def temperature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each location's demand into one-degree bins of regional temperature."""
    snapshot = Snapshot(spark, data_dir)
    return exploration.compute_temperature_response(
        snapshot.actuals(), snapshot.weather()
    )


def seasonal_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily and weekly seasonal naive forecast errors with the grid operator's, per location and day."""
    return exploration.backtest_seasonal_naive(
        Snapshot(spark, data_dir).actuals(), NAIVE_LAGS_HOURS
    )
