"""Data quality gate queries and diagnostic reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from morrowatt.operators import coverage, quality
from morrowatt.queries.snapshot import TODAY, Snapshot
from morrowatt.settings import DEFAULTS
from morrowatt.sources.tables import BRONZE_DEMAND, BRONZE_WEATHER, LOCATIONS

LIMITS = DEFAULTS.quality


def quality_gate_daily(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    window_days: int = LIMITS.daily_window_days,
) -> DataFrame:
    """Return each rule's result and observed value per location for the daily pre-forecast quality gate."""
    return quality.rule_results(
        _compute_window_counters(Snapshot(spark, data_dir), today, window_days), LIMITS
    )


def quality_gate_training(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    window_days: int = LIMITS.training_window_days,
) -> DataFrame:
    """Return whether each location passes the training quality gate, with a readable report of all failures."""
    return quality.verdicts(
        _compute_window_counters(Snapshot(spark, data_dir), today, window_days), LIMITS
    )


def quality_gate_history(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Evaluate the daily quality gate for every past day to show how often and why each location fails."""
    bronze_dfs = map(Snapshot(spark, data_dir).read, (BRONZE_DEMAND, BRONZE_WEATHER))
    return quality.gate_history(*bronze_dfs, today, LIMITS.daily_window_days, LIMITS)


def strict_completeness(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report gaps the quality gate misses: hours and days with no rows, and low forecast-day weather coverage."""
    snapshot = Snapshot(spark, data_dir)
    return quality.strict_completeness(
        *map(snapshot.read, (BRONZE_DEMAND, BRONZE_WEATHER, LOCATIONS)), today, LIMITS
    )


def timeline_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive missing hours in each location's demand data."""
    return coverage.find_timeline_gaps(Snapshot(spark, data_dir).read(BRONZE_DEMAND))


def stuck_demand_runs(
    spark: SparkSession, data_dir: str, min_hours: int = 6
) -> DataFrame:
    """Find stuck meter readings: consecutive hours of identical demand, which no quality gate rule detects."""
    return coverage.find_stuck_runs(Snapshot(spark, data_dir).actuals(), min_hours)


def demand_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and size of demand delays and revisions past the next forecast's cutoff, per location."""
    return coverage.compute_demand_timeliness(
        Snapshot(spark, data_dir).read(BRONZE_DEMAND)
    )


def city_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each weather station's missed hours, longest outage and offset from the regional temperature."""
    return coverage.compute_city_availability(
        Snapshot(spark, data_dir).read(BRONZE_WEATHER)
    )


def approx_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the weather feed by day, with approximate distinct counts of locations, stations and station-hours."""
    return coverage.approx_weather_coverage(
        Snapshot(spark, data_dir).read(BRONZE_WEATHER)
    )


def _compute_window_counters(
    snapshot: Snapshot, today: date, window_days: int
) -> DataFrame:
    return quality.window_counters(
        *map(snapshot.read, (BRONZE_DEMAND, BRONZE_WEATHER, LOCATIONS)),
        today,
        window_days,
        LIMITS,
    )
