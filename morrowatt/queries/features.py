"""Queries for the feature table, feature lookups and training data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from morrowatt.functions.times import DAY, last_hour
from morrowatt.operators import drift, features, labels, revisions
from morrowatt.plans.features import create_features
from morrowatt.queries.snapshot import TODAY, Snapshot
from morrowatt.session import materialize
from morrowatt.settings import DEFAULTS, FeatureSettings, Settings
from morrowatt.sources.tables import (
    BRONZE_DEMAND,
    BRONZE_WEATHER,
    HOLIDAYS,
    LOCATIONS,
    REQUESTS,
    feature_table,
)

NOON_CUTOFF_SETTINGS = FeatureSettings(min_lag_hours=36, lags_hours=(36, 48, 168))


def build_features(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and return the feature table: all model inputs per location and hour through the end of tomorrow."""
    warehouse = Snapshot(spark, data_dir).sandbox(
        BRONZE_DEMAND, BRONZE_WEATHER, LOCATIONS, HOLIDAYS
    )
    create_features(warehouse, today, settings)
    return warehouse.read(feature_table(settings.features)).drop("first_written")


def noon_cutoff_features(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    settings: FeatureSettings = NOON_CUTOFF_SETTINGS,
) -> DataFrame:
    """Build demand features for a day-ahead market that closes at noon, which requires a minimum lag of 36 hours."""
    return features.build_demand_features(
        Snapshot(spark, data_dir).actuals(), last_hour(today + DAY), settings
    )


def features_as_known(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Reconstruct features as of each forecast's issue time, flagging rows since restated by late-arriving data."""
    snapshot = Snapshot(spark, data_dir)
    feeds = snapshot.read(BRONZE_DEMAND), snapshot.read(BRONZE_WEATHER)
    return revisions.features_as_known(
        *feeds, last_hour(today + DAY), DEFAULTS.features
    )


def feature_drift(
    spark: SparkSession, data_dir: str, today: date = TODAY, recent_days: int = 14
) -> DataFrame:
    """Compare each measured feature's recent and earlier distributions to help diagnose degraded accuracy."""
    snapshot = Snapshot(spark, data_dir)
    settings = DEFAULTS.features
    features_df = features.build_demand_weather_features(
        snapshot.actuals(), snapshot.weather(), last_hour(today + DAY), settings
    )
    return drift.feature_drift(
        features_df, settings.measured_columns, today - (recent_days - 1) * DAY, today
    )


def point_in_time_lookup(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Deduplicate requests and join each to the latest feature row at or before its target timestamp."""
    snapshot = Snapshot(spark, data_dir)
    requests = (
        snapshot.read(REQUESTS).select("request_id", "location_id", "ts").distinct()
    )
    enriched_df = features.lookup_features(
        requests, snapshot.features(today), spread_by="request_id", sparse=True
    )
    return enriched_df.select(
        *requests.columns, "feature_ts", *DEFAULTS.features.columns
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each location's labels chronologically into training and holdout sets."""
    return labels.split_labels(
        Snapshot(spark, data_dir).actuals(), DEFAULTS.training.holdout_days
    )


def training_set(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Join each location's pre-holdout labels to their features, drop warm-up rows and flag validation days."""
    snapshot = Snapshot(spark, data_dir).with_stored_actuals()
    labels_df = labels.split_labels(snapshot.actuals(), DEFAULTS.training.holdout_days)
    training_df = materialize(
        labels.build_training_set(
            labels_df, snapshot.features(today), DEFAULTS.features
        ).drop("feature_ts")
    )
    return labels.add_validation_flag(
        training_df,
        labels.summarize_training_set(training_df, DEFAULTS.training.validation_days),
    )
