"""Tests for forecasting, serving and comparing champion models trained before the feature settings changed."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from morrowatt.plans.features import create_features
from morrowatt.settings import FeatureSettings, Settings
from morrowatt.sources import tables
from morrowatt.streaming.runner import run_available_now, read_file_stream
from morrowatt.streaming.serving import serve_requests
from morrowatt.streaming.tables import ANSWERED_REQUESTS
from tests.support import (
    HOUR,
    make_alias_events,
    make_arrow_table,
    parse_ts,
    index_by,
    demand_rows,
    populate_warehouse,
    hourly_timestamps,
    values,
)

TODAY = date(2018, 1, 6)
TIMES = hourly_timestamps("2018-01-01", 7 * 24)
NOW = parse_ts("2018-04-01")
MINIMAL_FEATURE_SETTINGS = Settings(
    FeatureSettings(
        lags_hours=(24,), rolling_windows_hours=(), weather_columns=("humidity",)
    )
)


def make_stump(feature: str, threshold: float, right_leaf_mw: float) -> list[dict]:
    split = {
        "feature": feature,
        "threshold": threshold,
        "null_left": True,
        "left_node": 1,
        "right_node": 2,
    }
    return [split, {"leaf_mw": 0.0}, {"leaf_mw": right_leaf_mw}]


def test_serving_uses_champion_training_features_at_half_hour_offsets(
    warehouse, tmp_path
):
    # Readings are at half past each hour and demand equals the hour index. The last hour of day five has index 119.
    times = [ts + HOUR / 2 for ts in TIMES[:144]]
    rows_by_table = {
        tables.BRONZE_DEMAND: demand_rows(1, times, lambda ts: (ts - times[0]) / HOUR),
        tables.MODEL_VERSIONS: [
            {
                "location_id": 1,
                "model_version": "1",
                "trees": [make_stump("lag_72h", 46.5, 1.0)],
            }
        ],
        tables.MODEL_ALIASES: make_alias_events((1, "champion", "1")),
    }
    populate_warehouse(warehouse, rows_by_table)
    create_features(warehouse, TODAY, MINIMAL_FEATURE_SETTINGS)
    (landing_dir := tmp_path / "requests").mkdir()
    for name, requests in {
        "before_history": {0: TIMES[0]},
        "inside": {1: times[118], 2: times[119]},
    }.items():
        rows = [
            {"request_id": request_id, "location_id": 1, "ts": ts, "requested_at": NOW}
            for request_id, ts in requests.items()
        ]
        pq.write_table(make_arrow_table(tables.REQUESTS, rows), landing_dir / name)
    run_available_now(
        serve_requests(
            read_file_stream(warehouse.spark, tables.REQUESTS, str(landing_dir), 1),
            warehouse,
            MINIMAL_FEATURE_SETTINGS,
        )
    )
    assert index_by(
        warehouse.read(ANSWERED_REQUESTS), "request_id", "predicted_mw"
    ) == {0: None, 1: 0, 2: 1}
