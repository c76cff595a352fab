"""Model registry queries: current champions, version lineage and promotion decisions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from morrowatt.operators import registry
from morrowatt.plans import registry as registry_jobs
from morrowatt.queries.snapshot import NOW, TODAY, Snapshot
from morrowatt.sources.tables import (
    EVALUATION_HISTORY,
    FORECASTS,
    LOCATIONS,
    MODEL_ALIASES,
    MODEL_VERSIONS,
    TUNING_TRIALS,
)


def champion_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's champion and challenger, with the champion's baseline MAPE from training."""
    return registry.build_alias_overview(
        *map(Snapshot(spark, data_dir).read, (LOCATIONS, MODEL_ALIASES, MODEL_VERSIONS))
    )


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hyperparameters with the lowest validation error for each tuning run."""
    return registry.select_best_trials(Snapshot(spark, data_dir).read(TUNING_TRIALS))


def evaluation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded lineage, tuning result, holdout errors and promotion status of each model version."""
    warehouse = Snapshot(spark, data_dir).sandbox(
        MODEL_VERSIONS, MODEL_ALIASES, TUNING_TRIALS
    )
    registry_jobs.record_evaluation_history(warehouse)
    return warehouse.read(EVALUATION_HISTORY)


def forecast_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's forecast used that morning's champion, and report the model's Git commit."""
    return registry.audit_forecast_lineage(
        *map(Snapshot(spark, data_dir).read, (FORECASTS, MODEL_VERSIONS, MODEL_ALIASES))
    )


def replay_promotions(
    spark: SparkSession, data_dir: str, margins_pct: Sequence[int] = (0, 1, 5)
) -> DataFrame:
    """Determine which versions would have been promoted under each margin, using recorded holdout errors."""
    return registry.replay_promotions(
        Snapshot(spark, data_dir).read(MODEL_VERSIONS), margins_pct
    )
