"""Streaming accuracy monitoring over forecasts, actuals and the inference log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from morrowatt.functions.metrics import logged_error, mape
from morrowatt.operators import accuracy
from morrowatt.operators.inference_log import DAY_KEY
from morrowatt.operators.joins import filter_locations
from morrowatt.plans.forecast import current_champions
from morrowatt.session import materialize
from morrowatt.settings import DEFAULTS, Settings
from morrowatt.sources.warehouse import Warehouse, collect_distinct_days
from morrowatt.streaming.runner import create_checkpointed_writer
from morrowatt.streaming.tables import (
    ACCURACY_WINDOWS,
    DAILY_ERRORS,
    DEGRADATION_STREAKS,
    FORECAST_PAIRS,
    FORECAST_PAIR_STATE,
)


def maintain_forecast_pairs(
    forecasts: DataFrame, bronze_demand: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Join each forecast hour to its latest actual, regardless of which arrives first.

    A stream-stream join is append-only, but a correction must update or delete a pair. The latest record from each
    side is therefore kept per hour in a state table, from which the pairs affected by a batch are recomputed.
    """
    actuals = bronze_demand.withColumnsRenamed(
        {"ts": "target_hour", "demand_mw": "actual_mw"}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.withColumn(
            "forecast_batch", when(col("ingest_id").isNull(), lit(batch_id))
        )
        updates = materialize(_merge_latest_pair_sides(tagged_df))
        days = collect_distinct_days(updates, "target_hour")
        key_cols = list(FORECAST_PAIR_STATE.key)
        warehouse.rewrite(
            FORECAST_PAIR_STATE,
            lambda existing: _merge_latest_pair_sides(existing.unionByName(updates)),
            days,
            updates,
        )
        pairs = warehouse.read_days(FORECAST_PAIR_STATE, days).dropna(
            subset=["forecast_batch", "actual_mw"]
        )
        pairs = pairs.withColumn(
            "abs_pct_error", logged_error("predicted_mw", "actual_mw")
        )
        pairs = FORECAST_PAIRS.conform(pairs.join(updates, key_cols, "left_semi"))
        warehouse.rewrite(
            FORECAST_PAIRS,
            lambda existing: existing.join(updates, key_cols, "left_anti").unionByName(
                pairs
            ),
            days,
            updates,
        )

    return create_checkpointed_writer(
        forecasts.unionByName(actuals, allowMissingColumns=True),
        warehouse,
        FORECAST_PAIRS.name,
        process_batch,
    )


def _merge_latest_pair_sides(df: DataFrame) -> DataFrame:
    forecast_cols = ("forecast_date", "model_version", "predicted_mw", "forecast_batch")
    actual_cols = ("actual_mw", "tso_forecast_mw", "ingest_id")
    latest_df = df.groupBy(*FORECAST_PAIR_STATE.key).agg(
        max_by(struct(*forecast_cols), "forecast_batch").alias("forecast"),
        max_by(struct(*actual_cols), "ingest_id").alias("actual"),
    )
    return latest_df.select(*FORECAST_PAIR_STATE.key, "forecast.*", "actual.*")


def maintain_accuracy_windows(
    inference_log: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert accuracy metrics across all locations for each scoring-time window, including open windows."""

    def process_batch(updated_windows: DataFrame, _: int) -> None:
        warehouse.upsert(ACCURACY_WINDOWS, materialize(updated_windows))

    return create_checkpointed_writer(
        accuracy.pooled_accuracy(inference_log),
        warehouse,
        ACCURACY_WINDOWS.name,
        process_batch,
    )


def maintain_degradation_streaks(
    inference_log: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Upsert the number of consecutive degraded days for each location in a batch.

    Late data can change whether any past day is degraded, so the streak is recomputed from the location's daily errors.
    """

    def process_batch(updated_errors: DataFrame, _: int) -> None:
        updated_errors = materialize(updated_errors)
        warehouse.upsert(
            DAILY_ERRORS,
            updated_errors,
            days=collect_distinct_days(updated_errors, "forecast_date"),
        )
        error_history = filter_locations(
            warehouse.read(DAILY_ERRORS),
            updated_errors.select("location_id").distinct(),
        )
        streaks = accuracy.degradation_streaks(
            error_history, current_champions(warehouse), settings.monitoring
        )
        warehouse.upsert(DEGRADATION_STREAKS, streaks)

    daily_errors = inference_log.groupBy(DAY_KEY).agg(
        mape("predicted_mw", "actual_mw").alias("mape")
    )
    return create_checkpointed_writer(
        daily_errors, warehouse, DEGRADATION_STREAKS.name, process_batch
    )
