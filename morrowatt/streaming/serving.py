"""Streaming inference for prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from morrowatt.operators.features import Features, add_feature_timestamp
from morrowatt.operators.registry import VERSION_KEY, add_serving_version
from morrowatt.operators.scoring import answer_requests, with_trees
from morrowatt.plans.retired_features import features_for
from morrowatt.session import materialize
from morrowatt.settings import DEFAULTS, Settings
from morrowatt.sources.tables import (
    FEATURE_GRIDS,
    MODEL_ALIASES,
    MODEL_VERSIONS,
    feature_table,
)
from morrowatt.sources.warehouse import Warehouse, collect_distinct_days
from morrowatt.streaming.runner import create_checkpointed_writer
from morrowatt.streaming.tables import ANSWERED_REQUESTS


def serve_requests(
    requests: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Score and record each request once, using the champion model as of the request time.

    Each batch reads features only for the days it needs. A retry keeps the original request timestamp, so
    deduplication only has to scan the stored responses for that day.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        answered_requests = warehouse.read_days(
            ANSWERED_REQUESTS, collect_distinct_days(batch_df, "requested_at")
        )
        new_requests = batch_df.distinct().join(
            answered_requests, "request_id", "left_anti"
        )
        versions = warehouse.read(MODEL_VERSIONS)
        grids = warehouse.read(FEATURE_GRIDS)
        new_requests = materialize(
            add_serving_version(
                new_requests, warehouse.read(MODEL_ALIASES), versions, "requested_at"
            )
        )
        days = collect_distinct_days(
            add_feature_timestamp(new_requests, grids, "request_id"), "feature_ts"
        )
        stored_features = Features(
            warehouse.read_days(feature_table(settings.features), days), grids
        )
        models = with_trees(new_requests.select(VERSION_KEY).distinct(), versions)
        features, extended_settings = features_for(
            warehouse, models, new_requests, stored_features, settings.features
        )
        warehouse.append(
            ANSWERED_REQUESTS,
            answer_requests(new_requests, features, versions, extended_settings),
        )

    return create_checkpointed_writer(
        requests, warehouse, ANSWERED_REQUESTS.name, process_batch
    )
