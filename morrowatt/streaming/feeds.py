"""Streaming ingestion of history files into the source table, and of live feeds into silver and quality counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from morrowatt.functions.times import utc_date
from morrowatt.operators import cleaning, quality
from morrowatt.plans.ingest import DEMAND_FEED, WEATHER_FEED, Feed
from morrowatt.session import cached, materialize
from morrowatt.settings import DEFAULTS, Settings
from morrowatt.sources.tables import (
    HOUR_KEY,
    REJECTED_DEMAND,
    SILVER_DEMAND,
    SILVER_WEATHER,
    SOURCE_DEMAND,
)
from morrowatt.sources.warehouse import Warehouse, collect_distinct_days
from morrowatt.streaming.runner import create_checkpointed_writer
from morrowatt.streaming.tables import QUALITY_COUNTERS, READING_COUNTS


def maintain_source_demand(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each hour's first line into the source table, regardless of arrival order; quarantine invalid lines."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            warehouse.append_missing(
                REJECTED_DEMAND,
                cleaning.filter_invalid_timestamps(batch_df, "time_iso"),
            )
            _upsert_source_demand(warehouse, cleaning.parse_demand_lines(batch_df))

    return create_checkpointed_writer(
        lines, warehouse, SOURCE_DEMAND.name, process_batch
    )


def maintain_silver_demand(
    bronze_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Keep the reading with the highest ``ingest_id`` per hour in silver, regardless of arrival order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_batch(
            warehouse, DEMAND_FEED, batch_df, f"{SILVER_DEMAND.name}-{batch_id}"
        )

    return create_checkpointed_writer(
        bronze_df, warehouse, SILVER_DEMAND.name, process_batch
    )


def maintain_silver_weather(
    bronze_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Incrementally update regional weather in silver, even when a city's readings span multiple batches."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_batch(
            warehouse, WEATHER_FEED, batch_df, f"{SILVER_WEATHER.name}-{batch_id}"
        )

    return create_checkpointed_writer(
        bronze_df, warehouse, SILVER_WEATHER.name, process_batch
    )


def ingest_batch(
    warehouse: Warehouse, feed: Feed, batch_df: DataFrame, batch_name: str
) -> DataFrame:
    """Write a batch to bronze, recompute the affected silver hours from bronze, and return their keys.

    Deriving silver from bronze keeps it consistent with a full rebuild by the batch job.
    """
    with cached(batch_df):
        warehouse.overwrite_partitions(
            feed.streamed, batch_df.withColumn("batch", lit(batch_name))
        )
        batch_keys = materialize(batch_df.select(*HOUR_KEY).dropna().distinct())
    days = collect_distinct_days(batch_keys, "ts")
    key_cols = list(HOUR_KEY)
    updates = feed.clean(feed.read_bronze(warehouse, days)).join(
        batch_keys, key_cols, "left_semi"
    )
    warehouse.rewrite(
        feed.silver,
        lambda existing: existing.join(batch_keys, key_cols, "left_anti").unionByName(
            updates
        ),
        days,
        batch_keys,
    )
    return batch_keys


def maintain_quality_counters(
    bronze_df: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Evaluate the quality gate's demand rules per location and day as rows arrive."""
    warehouse.partition_by_day(READING_COUNTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = _accumulate_quality_counts(
            warehouse, quality.reading_counters(batch_df, settings.quality), batch_id
        )
        daily_quality = quality.with_verdict(
            quality.daily_demand_counters(totals),
            quality.demand_rules(settings.quality),
        )
        warehouse.upsert(
            QUALITY_COUNTERS,
            daily_quality.withColumnsRenamed(
                {"demand_rows": "row_count", "demand_nulls": "null_rows"}
            ),
        )

    return create_checkpointed_writer(
        bronze_df, warehouse, QUALITY_COUNTERS.name, process_batch
    )


def _upsert_source_demand(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert the first line per hour. Stored rows retain their line id for deduplication against later batches."""
    updates = materialize(
        SOURCE_DEMAND.conform(cleaning.deduplicate_demand_lines(lines))
    )
    days = collect_distinct_days(updates, "ts")
    warehouse.rewrite(
        SOURCE_DEMAND,
        lambda existing: cleaning.deduplicate_demand_lines(
            existing.unionByName(updates)
        ),
        days,
        updates,
    )


def _accumulate_quality_counts(
    warehouse: Warehouse, counts: DataFrame, batch_id: int
) -> DataFrame:
    """Idempotently add a batch's counts to the running totals and return those of each affected location and day."""

    def add_utc_date(df: DataFrame) -> DataFrame:
        return df.withColumn("utc_date", utc_date("ts"))

    counts = materialize(counts.withColumn("batch_id", lit(batch_id)))
    days = collect_distinct_days(counts, "ts")
    key_cols = list(HOUR_KEY)

    def merge_batch_counts(totals: DataFrame) -> DataFrame:
        new_counts = counts.join(
            totals.filter(col("batch_id") >= batch_id), key_cols, "left_anti"
        )
        sums = (F.sum(counter).alias(counter) for counter in quality.READING_COUNTERS)
        return (
            totals.unionByName(new_counts.dropna(subset=key_cols))
            .groupBy(key_cols)
            .agg(*sums, F.max("batch_id").alias("batch_id"))
        )

    warehouse.rewrite(READING_COUNTS, merge_batch_counts, days, counts)
    batch_keys = add_utc_date(counts).select("location_id", "utc_date").distinct()
    return add_utc_date(warehouse.read_days(READING_COUNTS, days)).join(
        batch_keys, batch_keys.columns, "left_semi"
    )
