"""Incremental updates of lag and rolling features from the streaming demand feed."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least
from pyspark.sql.streaming import DataStreamWriter

from morrowatt.functions.times import HOUR, hours, is_whole_hour, timestamp
from morrowatt.operators.features import build_demand_features_for_spans
from morrowatt.operators.timegrid import merge_spans
from morrowatt.plans.ingest import DEMAND_FEED
from morrowatt.session import materialize
from morrowatt.settings import DEFAULTS, FeatureSettings, Settings
from morrowatt.sources.tables import SILVER_DEMAND
from morrowatt.sources.warehouse import Warehouse
from morrowatt.streaming.feeds import ingest_batch
from morrowatt.streaming.runner import create_checkpointed_writer
from morrowatt.streaming.tables import DEMAND_FEATURE_GRIDS, demand_feature_table


def maintain_demand_features(
    bronze_df: DataFrame,
    warehouse: Warehouse,
    horizon: Callable[[], datetime],
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Return a stream writer that updates silver demand and the features for every whole hour through ``horizon()``.

    Each micro-batch recomputes the hours whose lookback window includes one of its readings, plus any hours added to a
    location's range. The range is written last, so a replayed batch detects the same missing hours.
    """
    table = demand_feature_table(settings.features)
    lookback = settings.features.lookback_hours

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        end = timestamp(horizon())
        ingested_df = ingest_batch(
            warehouse, DEMAND_FEED, batch_df, f"{table.name}-{batch_id}"
        )
        readings_df = ingested_df.filter(is_whole_hour(col("ts")) & (col("ts") <= end))
        ranges_df = materialize(
            _compute_feature_ranges(
                warehouse.read(DEMAND_FEATURE_GRIDS), readings_df, end
            )
        )
        spans_df = materialize(
            _find_stale_spans(ranges_df, readings_df, end, settings.features)
        )
        earliest, latest = spans_df.agg(F.min("span_start"), F.max("span_end")).first()
        if earliest is None:
            return
        demand_df = warehouse.read(
            SILVER_DEMAND, (earliest - lookback * HOUR).date(), latest.date()
        )
        warehouse.upsert(
            table,
            build_demand_features_for_spans(spans_df, demand_df, settings.features),
        )
        is_unchanged = col("old_first").eqNullSafe(col("first_ts")) & col(
            "old_last"
        ).eqNullSafe(col("last_ts"))
        warehouse.append(DEMAND_FEATURE_GRIDS, ranges_df.filter(~is_unchanged))

    return create_checkpointed_writer(bronze_df, warehouse, table.name, process_batch)


def _compute_feature_ranges(
    grids_df: DataFrame, readings_df: DataFrame, end: Column
) -> DataFrame:
    """Return each location's current (``old_first``, ``old_last``) and target (``first_ts``, ``last_ts``) range."""
    return (
        grids_df.unionByName(
            readings_df.select("location_id", "ts"), allowMissingColumns=True
        )
        .groupBy("location_id")
        .agg(
            F.min("first_ts").alias("old_first"),
            F.max("last_ts").alias("old_last"),
            least(F.min("first_ts"), F.min("ts")).alias("first_ts"),
            greatest(F.max("last_ts"), end).alias("last_ts"),
        )
    )


def _find_stale_spans(
    ranges_df: DataFrame, readings_df: DataFrame, end: Column, settings: FeatureSettings
) -> DataFrame:
    def to_spans(df: DataFrame, start: Column, stop: Column) -> DataFrame:
        return df.filter(start <= stop).select(
            "location_id", start.alias("span_start"), stop.alias("span_end")
        )

    ts = col("ts")
    affected_df = to_spans(
        readings_df,
        ts + hours(settings.min_lag_hours),
        least(ts + hours(settings.lookback_hours), end),
    )
    leading_df = to_spans(
        ranges_df,
        col("first_ts"),
        coalesce(col("old_first") - hours(1), col("last_ts")),
    )
    trailing_df = to_spans(ranges_df, col("old_last") + hours(1), col("last_ts"))
    stale_df = merge_spans(leading_df.union(trailing_df).union(affected_df))
    return stale_df.join(ranges_df.select("location_id", "first_ts"), "location_id")
