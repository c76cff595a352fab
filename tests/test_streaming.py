"""Test that streaming jobs match their batch equivalents after out-of-order input, a restart and a batch replay."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from morrowatt.functions.times import is_whole_hour
from morrowatt.operators import accuracy, cleaning
from morrowatt.operators.features import build_demand_features
from morrowatt.queries.snapshot import FEATURES, Snapshot
from morrowatt.settings import DEFAULTS
from morrowatt.sources import tables
from morrowatt.sources.history_files import get_csv_header
from morrowatt.streaming import features, feeds, monitoring
from morrowatt.streaming import tables as results
from morrowatt.streaming.runner import run_available_now, read_file_stream
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    parse_ts,
    demand_rows,
    populate_warehouse,
    make_df,
    hourly_timestamps,
    values,
    write_csv,
)


class LandingZone:
    """Streaming file source with one directory per table. Jobs read one file from each per micro-batch."""

    def __init__(self, root: Path) -> None:
        self.root, self.tables = root, []

    def deliver(self, table, rows) -> None:
        self.tables.append(table)
        file = self.root / table.name / f"{len(self.tables)}"
        file.parent.mkdir(exist_ok=True)
        if table == tables.RAW_DEMAND:
            write_csv(file, get_csv_header(table), [list(row.values()) for row in rows])
        else:
            pq.write_table(make_arrow_table(table, rows), file)

    def run(self, job, warehouse) -> None:
        inputs = dict.fromkeys(self.tables)
        streams = [
            read_file_stream(warehouse.spark, table, f"{self.root}/{table.name}", 1)
            for table in inputs
        ]
        run_available_now(job(*streams, warehouse))


def delete_last_checkpoint_commit(warehouse) -> None:
    """Simulate a crash between the last micro-batch's writes and its commit, so that a restart replays it."""
    [commits_dir] = Path(warehouse.folder).glob("_streams/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / f"{last_batch_id}").unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path)


@pytest.fixture
def data(spark, awkward_dir):
    return Snapshot(spark, awkward_dir)


@pytest.fixture
def streamed(data, landing):
    def run(job, *inputs, warehouse=None):
        warehouse = warehouse or data.sandbox()
        for offset in (0, 1):
            for table in inputs:
                landing.deliver(
                    table,
                    pq.read_table(f"{data.data_dir}/{table.name}.parquet").to_pylist()[
                        offset::2
                    ],
                )
            landing.run(job, warehouse)
        delete_last_checkpoint_commit(warehouse)
        landing.run(job, warehouse)
        return warehouse

    return run


def test_source_demand(data, streamed):
    warehouse = streamed(feeds.maintain_source_demand, tables.RAW_DEMAND)
    lines = data.read(tables.RAW_DEMAND)
    assert_same_rows(
        warehouse.read(tables.SOURCE_DEMAND),
        tables.SOURCE_DEMAND.conform(cleaning.standardize_demand(lines)),
    )
    rejected = cleaning.filter_invalid_timestamps(lines, "time_iso")
    assert values(warehouse.read(tables.REJECTED_DEMAND), "line_id") == values(
        rejected, "line_id"
    )


def test_silver_demand(data, streamed):
    assert_same_rows(
        streamed(feeds.maintain_silver_demand, tables.BRONZE_DEMAND).read(
            tables.SILVER_DEMAND
        ),
        data.actuals(),
    )


def test_silver_weather(data, streamed):
    warehouse = streamed(feeds.maintain_silver_weather, tables.BRONZE_WEATHER)
    assert_same_rows(warehouse.read(tables.SILVER_WEATHER), data.weather())


def test_reading_counts_compact_batch_partitions_into_hourly_totals_idempotently(
    warehouse, landing
):
    times = hourly_timestamps("2018-01-01", 24)
    count_row = {
        "location_id": 1,
        "ts": times[0],
        "demand_rows": 1,
        "demand_nulls": 0,
        "out_of_range": 0,
    }
    batch_partitioned_table = replace(results.READING_COUNTS, split_by=("batch_id",))
    populate_warehouse(
        warehouse,
        {
            batch_partitioned_table: [
                count_row | {"batch_id": batch_id} for batch_id in (-2, -1)
            ]
        },
    )
    landing.deliver(tables.BRONZE_DEMAND, demand_rows(1, times))
    landing.deliver(tables.BRONZE_DEMAND, demand_rows(1, times[:2]))
    landing.run(feeds.maintain_quality_counters, warehouse)
    delete_last_checkpoint_commit(warehouse)
    landing.run(feeds.maintain_quality_counters, warehouse)
    assert values(warehouse.read(results.READING_COUNTS), "ts", "demand_rows") == list(
        zip(times, [4, 2, *[1] * 22])
    )
    assert values(
        warehouse.read(results.QUALITY_COUNTERS), "row_count", "duplicate_rows"
    ) == [(28, 4)]
    assert (
        len(list(Path(warehouse.path(results.READING_COUNTS)).rglob("*.parquet"))) == 1
    )


def test_late_row_rewrites_only_one_bucket_of_one_date_partition(warehouse, landing):
    def ingest_and_list_files(rows):
        landing.deliver(tables.BRONZE_DEMAND, rows)
        landing.run(feeds.maintain_silver_demand, warehouse)
        return set(Path(warehouse.path(tables.SILVER_DEMAND)).rglob("*.parquet"))

    warehouse.create_namespace(location_buckets=4)
    times = hourly_timestamps("2018-01-01", 48)
    before = ingest_and_list_files(
        [row for location_id in range(20) for row in demand_rows(location_id, times)]
    )
    after = ingest_and_list_files(demand_rows(7, times[:1], lambda _: 1.0, ingest_id=2))
    assert (len(before), len(before - after), len(after - before)) == (8, 1, 1)
    assert values(warehouse.read(tables.SILVER_DEMAND), "ingest_id") == [1] * (
        20 * 48 - 1
    ) + [2]


def test_demand_features(data, streamed):
    end = parse_ts("2018-04-01 23:00")
    warehouse = streamed(
        partial(features.maintain_demand_features, horizon=lambda: end),
        tables.BRONZE_DEMAND,
    )
    expected = build_demand_features(
        data.actuals().filter(is_whole_hour(col("ts"))), end, DEFAULTS.features
    )
    assert_same_rows(
        warehouse.read(results.demand_feature_table(DEFAULTS.features)), expected
    )


def test_demand_features_backfill_and_extend_to_horizon_including_idle_locations(
    spark, landing, warehouse
):
    initial_rows = demand_rows(1, hourly_timestamps("2018-02-01", 30)) + demand_rows(
        2, hourly_timestamps("2018-02-01", 30)
    )
    late_rows = demand_rows(1, [parse_ts("2018-01-15")])
    for rows, end in (
        (initial_rows, parse_ts("2018-02-02 23:00")),
        (late_rows, parse_ts("2018-02-04 23:00")),
    ):
        landing.deliver(tables.BRONZE_DEMAND, rows)
        landing.run(
            partial(features.maintain_demand_features, horizon=lambda end=end: end),
            warehouse,
        )
    expected = build_demand_features(
        make_df(spark, tables.SILVER_DEMAND, initial_rows + late_rows),
        end,
        DEFAULTS.features,
    )
    assert_same_rows(
        warehouse.read(results.demand_feature_table(DEFAULTS.features)), expected
    )


def test_correction_to_null_deletes_sole_forecast_pair_of_day(landing, warehouse):
    hour = parse_ts("2018-01-01 10:00")
    landing.deliver(
        tables.FORECASTS,
        [{"location_id": 1, "target_hour": hour, "predicted_mw": 110.0}],
    )
    for ingest_id, actual_mw, expected_errors in ((1, 100.0, [10.0]), (2, None, [])):
        landing.deliver(
            tables.BRONZE_DEMAND,
            demand_rows(1, [hour], {hour: actual_mw}.get, ingest_id),
        )
        landing.run(monitoring.maintain_forecast_pairs, warehouse)
        assert (
            values(warehouse.read(results.FORECAST_PAIRS), "abs_pct_error")
            == expected_errors
        )


def test_accuracy_windows(data, streamed):
    warehouse = streamed(monitoring.maintain_accuracy_windows, tables.INFERENCE_LOG)
    assert_same_rows(
        warehouse.read(results.ACCURACY_WINDOWS),
        accuracy.pooled_accuracy(data.read(tables.INFERENCE_LOG)),
    )


def test_degradation_streaks(data, streamed):
    warehouse = data.sandbox(
        tables.LOCATIONS, tables.MODEL_VERSIONS, tables.MODEL_ALIASES
    )
    streamed(
        monitoring.maintain_degradation_streaks,
        tables.INFERENCE_LOG,
        warehouse=warehouse,
    )
    daily_metrics = accuracy.daily_metrics(data.read(tables.INFERENCE_LOG))
    expected = accuracy.degradation_streaks(
        daily_metrics, data.champions(), DEFAULTS.monitoring
    )
    assert_same_rows(warehouse.read(results.DEGRADATION_STREAKS), expected)
