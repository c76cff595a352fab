"""Labels and their train, validation and holdout splits. Splits are always chronological, never random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from morrowatt.functions.times import HOURS_PER_DAY, hours
from morrowatt.operators.features import Features, lookup_features
from morrowatt.operators.joins import salted_join
from morrowatt.settings import FeatureSettings, QualitySettings

LABEL = "demand_mw"
TRAIN, HOLDOUT = "train", "holdout"


def is_in_demand_range(column: str, limits: QualitySettings) -> Column:
    return col(column).between(limits.demand_min_mw, limits.demand_max_mw)


def has_longest_lag(settings: FeatureSettings) -> Column:
    """Check that the longest lag is not null. It is missing at the start of a history and after a gap."""
    return col(settings.longest_lag).isNotNull()


def compute_cutoffs(df: DataFrame, days: int) -> DataFrame:
    """Compute each location's ``cutoff`` as its latest timestamp minus ``days`` days."""
    return df.groupBy("location_id").agg(_days_before_latest(days).alias("cutoff"))


def split_labels(actuals: DataFrame, holdout_days: int) -> DataFrame:
    """Return actuals with non-null demand, adding the location's ``cutoff`` and a train or holdout ``split``."""
    labels = actuals.filter(col(LABEL).isNotNull()).select(
        "location_id", "ts", LABEL, "tso_forecast_mw"
    )
    split = when(col("ts") <= col("cutoff"), TRAIN).otherwise(HOLDOUT)
    return salted_join(labels, compute_cutoffs(labels, holdout_days), "ts").withColumn(
        "split", split
    )


def filter_holdout(labels: DataFrame) -> DataFrame:
    return labels.filter(col("split") == HOLDOUT)


def build_training_set(
    labels: DataFrame, features: Features, settings: FeatureSettings
) -> DataFrame:
    """Join training labels to their features, excluding warm-up rows and the grid operator's forecast column."""
    examples = lookup_features(labels.filter(col("split") == TRAIN), features).filter(
        has_longest_lag(settings)
    )
    return examples.select("location_id", "ts", "feature_ts", LABEL, *settings.columns)


def summarize_training_set(training_df: DataFrame, validation_days: int) -> DataFrame:
    """Return each location's row count, its validation cutoff, and whether any rows remain for fitting."""
    fit_through = _days_before_latest(validation_days)
    return training_df.groupBy("location_id").agg(
        count("*").alias("train_rows"),
        fit_through.alias("fit_through"),
        (F.min("ts") <= fit_through).alias("can_fit"),
    )


def add_validation_flag(training_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Keep the locations in ``summary_df`` and add ``is_validation``, true for rows after ``fit_through``."""
    joined_df = salted_join(
        training_df, summary_df.select("location_id", "fit_through"), "ts", "inner"
    )
    return joined_df.withColumn("is_validation", col("ts") > col("fit_through")).drop(
        "fit_through"
    )


def _days_before_latest(days: int) -> Column:
    return F.max("ts") - hours(days * HOURS_PER_DAY)
