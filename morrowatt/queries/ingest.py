"""Queries for ingesting the raw history files into bronze and silver."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from morrowatt.operators import cleaning, coverage
from morrowatt.plans import features, history, ingest
from morrowatt.queries.snapshot import START_DAY, Snapshot
from morrowatt.sources.tables import (
    BRONZE_DEMAND,
    BRONZE_WEATHER,
    RAW_DEMAND,
    RAW_WEATHER,
    SILVER_DEMAND,
    SILVER_WEATHER,
    SOURCE_DEMAND,
    SOURCE_WEATHER,
    Table,
)


def build_source_tables(snapshot: Snapshot) -> dict[Table, DataFrame]:
    """Standardize the snapshot's raw lines into one DataFrame per source table."""
    return {
        SOURCE_DEMAND: cleaning.standardize_demand(snapshot.read(RAW_DEMAND)),
        SOURCE_WEATHER: cleaning.standardize_weather(snapshot.read(RAW_WEATHER)),
    }


def raw_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, duplicate and loaded lines per location and feed, and quarantine the rejected lines."""
    snapshot = Snapshot(spark, data_dir)
    return history.audit_lines(
        snapshot.sandbox(), snapshot.read(RAW_DEMAND), snapshot.read(RAW_WEATHER)
    )


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize historical coverage per location: row counts, time range, null demand and reporting cities."""
    sources = build_source_tables(Snapshot(spark, data_dir))
    return coverage.summarize_coverage(sources[SOURCE_DEMAND], sources[SOURCE_WEATHER])


def backfill_bronze_to_cutoff(
    spark: SparkSession, data_dir: str, start_day: date = START_DAY
) -> DataFrame:
    """Reset bronze to the history before ``start_day`` and return its time range per location and feed."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox(derived=build_source_tables(snapshot))
    ingest.backfill_to_cutoff(warehouse, start_day)
    return ingest.bronze_spans(warehouse)


def build_silver_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return silver demand: one row per location and timestamp, with late corrections applied."""
    warehouse = Snapshot(spark, data_dir).sandbox(BRONZE_DEMAND)
    features.rebuild_silver(warehouse, ingest.DEMAND_FEED)
    return warehouse.read(SILVER_DEMAND).drop("ingest_id")


def build_silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return silver regional weather: one row per location and timestamp, with cities weighted equally."""
    warehouse = Snapshot(spark, data_dir).sandbox(BRONZE_WEATHER)
    features.rebuild_silver(warehouse, ingest.WEATHER_FEED)
    return warehouse.read(SILVER_WEATHER).drop("readings", "city_count")
