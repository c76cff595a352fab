"""Update the per-location model registry."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from morrowatt.functions.metrics import should_promote
from morrowatt.functions.times import timestamp
from morrowatt.operators import labels, registry
from morrowatt.operators.features import Features
from morrowatt.plans.features import read_features
from morrowatt.session import materialize
from morrowatt.settings import DEFAULTS, Settings
from morrowatt.sources.tables import (
    EVALUATION_HISTORY,
    LOCATIONS,
    MODEL_ALIASES,
    MODEL_VERSIONS,
    SILVER_DEMAND,
    TUNING_TRIALS,
)
from morrowatt.sources.warehouse import Warehouse


def append_alias_events(
    warehouse: Warehouse, alias_updates: DataFrame, now: datetime
) -> None:
    """Append an event for each location, ``alias_name`` and ``model_version``, with an ID above all existing IDs."""
    max_event_id = (
        warehouse.read(MODEL_ALIASES).agg(F.max("alias_event_id")).first()[0] or 0
    )
    event_columns = {
        "alias_event_id": monotonically_increasing_id() + (max_event_id + 1),
        "set_at": timestamp(now),
    }
    warehouse.append(
        MODEL_ALIASES, materialize(alias_updates).withColumns(event_columns)
    )


def promote_version(
    warehouse: Warehouse, location_id: int, version: str, now: datetime
) -> None:
    """Promote a registered version to its location's champion without comparing metrics. Also used for rollbacks."""
    is_target_version = (col("location_id") == location_id) & (
        col("model_version") == version
    )
    versions = warehouse.read(MODEL_VERSIONS).filter(is_target_version)
    if versions.isEmpty():
        raise LookupError(
            f"Location {location_id} has no version {version} in {warehouse.folder}."
        )
    if registry.champions(warehouse.read(MODEL_ALIASES), versions).isEmpty():
        alias_update = versions.select(
            *registry.VERSION_KEY, lit(registry.CHAMPION).alias("alias_name")
        )
        append_alias_events(warehouse, alias_update, now)


def add_current_champion(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add each location's current champion version as ``champion_after``."""
    champions = registry.champions(
        warehouse.read(MODEL_ALIASES), warehouse.read(MODEL_VERSIONS)
    )
    champion_versions = champions.select(
        "location_id", col("model_version").alias("champion_after")
    )
    return df.join(champion_versions, "location_id", "left")


def record_evaluation_history(warehouse: Warehouse) -> None:
    inputs = (
        warehouse.read(table)
        for table in (MODEL_VERSIONS, MODEL_ALIASES, TUNING_TRIALS)
    )
    warehouse.overwrite(EVALUATION_HISTORY, registry.build_evaluation_history(*inputs))
