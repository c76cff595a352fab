"""One-time setup job that loads the history files and builds an environment's feature table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from morrowatt.functions.times import DAY
from morrowatt.plans import history
from morrowatt.plans.features import create_features
from morrowatt.plans.ingest import backfill_to_cutoff
from morrowatt.session import run_concurrently
from morrowatt.settings import DEFAULTS, Settings
from morrowatt.sources.warehouse import Warehouse


def run_setup(
    warehouse: Warehouse,
    demand_lines: DataFrame,
    weather_lines: DataFrame,
    start_day: date,
    settings: Settings = DEFAULTS,
) -> None:
    """Populate the source, bronze, silver and feature tables so the first daily run can load ``start_day``."""
    warehouse.create_namespace()
    run_concurrently(
        warehouse.spark,
        [
            lambda: history.load_demand(warehouse, demand_lines),
            lambda: history.load_weather(warehouse, weather_lines),
        ],
    )
    backfill_to_cutoff(warehouse, start_day)
    create_features(warehouse, start_day - DAY, settings)
