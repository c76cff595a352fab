import random
from datetime import date
from functools import partial
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, minute

from morrowatt.functions.times import timestamp
from morrowatt.operators import features, labels
from morrowatt.operators.timegrid import SPAN_HOURS
from morrowatt.plans.features import refresh_features
from morrowatt.queries.snapshot import FEATURES
from morrowatt.settings import DEFAULTS, FeatureSettings
from morrowatt.sources import tables
from morrowatt.sources.holidays import spanish_holidays
from morrowatt.sources.warehouse import Warehouse
from tests.support import (
    HOUR,
    assert_same_rows,
    parse_ts,
    index_by,
    demand_rows,
    make_df,
    hourly_timestamps,
    crash_on_call,
    corrupt_parquet_files,
    values,
    seasonal_demand,
    make_weather_rows,
)

FEATURE_CHANGES = tables.feature_change_table(DEFAULTS.features)


def build(spark, rows, end_ts, since=None):
    demand = make_df(spark, tables.SILVER_DEMAND, rows)
    weather = make_df(spark, tables.SILVER_WEATHER, [])
    locations = make_df(
        spark, tables.LOCATIONS, [{"location_id": 1, "country_code": "ES"}]
    )
    holidays = spanish_holidays(spark, range(2017, 2019))
    return features.build_features(
        demand, weather, locations, holidays, end_ts, DEFAULTS.features, since
    ).rows


@pytest.mark.parametrize(
    "settings",
    [
        DEFAULTS.features,
        FeatureSettings(
            min_lag_hours=30, lags_hours=(31,), rolling_windows_hours=(5, 55)
        ),
    ],
)
def test_lags_and_rolling_means_match_brute_force_across_gaps_and_spans(
    spark, settings
):
    rng = random.Random(1)
    times = hourly_timestamps("2017-01-01 00:15", 2 * SPAN_HOURS)
    demand = {ts: rng.uniform(1e4, 5e4) for ts in times if rng.random() < 0.82} | {
        times[0]: 1e18
    }
    readings = make_df(
        spark, tables.SILVER_DEMAND, demand_rows(1, list(demand), demand.get)
    )
    features_by_ts = index_by(
        features.build_demand_features(readings, times[-1], settings),
        "ts",
        *settings.demand_columns,
    )

    def rolling_mean(ts, window_hours):
        window = [
            ts - (settings.min_lag_hours + offset) * HOUR
            for offset in range(window_hours)
        ]
        observed = [demand[hour] for hour in window if hour in demand]
        return fmean(observed) if len(observed) >= int(0.8 * window_hours) else None

    assert sorted(features_by_ts) == times
    for ts, row in features_by_ts.items():
        lags = [demand.get(ts - lag * HOUR) for lag in settings.lags_hours]
        assert row == pytest.approx(
            (
                *lags,
                *(
                    rolling_mean(ts, window_hours)
                    for window_hours in settings.rolling_windows_hours
                ),
            )
        )


def test_features_do_not_leak_from_last_24_hours_or_other_locations(spark):
    times = hourly_timestamps("2017-01-01", 400)
    rows_with_outliers = demand_rows(
        1, times, lambda ts: 1e9 if ts > times[-25] else seasonal_demand(ts)
    )
    rows_with_outliers += demand_rows(2, times, lambda _: 1e9)
    assert_same_rows(
        build(spark, rows_with_outliers, times[-1]).filter("location_id = 1"),
        build(spark, demand_rows(1, times), times[-1]),
    )


def test_incremental_build_matches_full_build(spark):
    rows = demand_rows(1, hourly_timestamps("2017-01-01 00:30", 400))
    end_ts = parse_ts("2017-01-18 23:00")
    expected = build(spark, rows, end_ts).filter(
        col("ts") >= timestamp(parse_ts("2017-01-17 23:30"))
    )
    assert_same_rows(build(spark, rows, end_ts, since=parse_ts("2017-01-18")), expected)


def test_calendar_features_use_local_time(spark):
    rows = index_by(
        build(spark, demand_rows(1, [parse_ts("2017-03-26")]), parse_ts("2017-12-26")),
        "ts",
    )
    local_hours_by_start = {
        "2017-03-26 00:00": [1, 3],
        "2017-07-03 22:00": [0, 1],
        "2017-10-29 00:00": [2, 2],
    }
    for start, local_hours in local_hours_by_start.items():
        assert [
            rows[ts].hour_of_day for ts in hourly_timestamps(start, 2)
        ] == local_hours
    assert [rows[ts].is_holiday for ts in hourly_timestamps("2017-12-24 22:00", 3)] == [
        0,
        1,
        1,
    ]
    assert [
        (rows[ts].day_of_week, rows[ts].is_weekend)
        for ts in hourly_timestamps("2017-12-24 22:00", 2)
    ] == [(6, 1), (0, 0)]
    assert rows[parse_ts("2017-04-14 12:00")].is_holiday == 1


def test_point_in_time_lookup_returns_latest_row_across_time_grids(spark):
    rows = [
        ("10:00", 1.0),
        ("11:00", None),
        ("12:00", 3.0),
        ("09:30", 4.0),
        ("10:30", 5.0),
    ]
    rows = make_df(
        spark,
        FEATURES,
        [
            {"location_id": 1, "ts": parse_ts(f"2018-01-01 {ts}"), "temp_c": v}
            for ts, v in rows
        ],
    )
    grids = rows.groupBy("location_id", minute("ts")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    stored_features = features.Features(rows, grids)
    expected = {
        "09:29": None,
        "09:30": 4.0,
        "10:29": 1.0,
        "10:59": 5.0,
        "11:45": None,
        "23:00": 3.0,
    }
    keys = [
        {"caller": ts, "location_id": 1, "ts": parse_ts(f"2018-01-01 {ts}")}
        for ts in expected
    ]
    keys += [
        {"caller": "no time", "location_id": 1},
        {"caller": "elsewhere", "location_id": 2, "ts": parse_ts("2018-01-02")},
    ]
    actual = index_by(
        features.lookup_features(
            make_df(spark, tables.REQUESTS, keys), stored_features
        ),
        "caller",
        "temp_c",
    )
    assert actual == expected | {"no time": None, "elsewhere": None}


def test_holdout_covers_last_labeled_days(spark):
    times = hourly_timestamps("2017-01-01", 500)
    actuals = make_df(
        spark,
        tables.SILVER_DEMAND,
        demand_rows(
            1, times, lambda ts: seasonal_demand(ts) if ts < times[400] else None
        ),
    )
    assert (
        values(labels.filter_holdout(labels.split_labels(actuals, 7)), "ts")
        == times[232:400]
    )


def test_refresh_retry_merges_late_correction_and_records_it_once(spark, warehouse):
    def append_demand(rows):
        warehouse.append(
            tables.BRONZE_DEMAND, make_df(spark, tables.BRONZE_DEMAND, rows)
        )

    first_day = date(2018, 1, 2)
    second_day = date(2018, 1, 3)
    append_demand(demand_rows(1, hourly_timestamps("2018-01-01", 48)))
    refresh_features(warehouse, first_day)
    append_demand(
        demand_rows(1, [parse_ts("2018-01-01 05:00")], lambda _: None, ingest_id=2)
    )
    with crash_on_call(Warehouse, "upsert", call=2):
        refresh_features(warehouse, second_day)

    for _ in range(2):
        refresh_features(warehouse, second_day)
        stored_features, changes = index_by(warehouse.read(FEATURES), "ts"), index_by(
            warehouse.read(FEATURE_CHANGES), "ts"
        )
        assert [row.first_written for _, row in sorted(stored_features.items())] == [
            first_day
        ] * 72 + [second_day] * 24
        assert stored_features[parse_ts("2018-01-02 05:00")].lag_24h is None
        assert changes[parse_ts("2018-01-02 05:00")].changed_features == "lag_24h"
        assert sum(row.change_type == "insert" for row in changes.values()) == 24


def test_second_refresh_on_same_day_appends_to_change_log(spark, warehouse):
    def append_and_refresh(rows, today):
        warehouse.append(
            tables.BRONZE_DEMAND, make_df(spark, tables.BRONZE_DEMAND, rows)
        )
        refresh_features(warehouse, today)

    append_and_refresh(
        demand_rows(1, hourly_timestamps("2018-01-01", 24)), date(2018, 1, 1)
    )
    append_and_refresh(
        demand_rows(1, hourly_timestamps("2018-01-02", 24)), date(2018, 1, 2)
    )
    append_and_refresh(
        demand_rows(1, hourly_timestamps("2018-01-02", 24), lambda _: 1.0, ingest_id=2),
        date(2018, 1, 2),
    )
    assert (
        values(warehouse.read(FEATURE_CHANGES), "refresh_no", "change_type")
        == [(2, "insert")] * 24 + [(3, "update")] * 24
    )


def assert_matches_full_rebuild(warehouse, today, root):
    inputs = (
        tables.BRONZE_DEMAND,
        tables.BRONZE_WEATHER,
        tables.LOCATIONS,
        tables.HOLIDAYS,
    )
    rebuilt = Warehouse(
        warehouse.spark,
        str(root),
        "uat",
        {table: warehouse.read(table) for table in inputs},
    )
    refresh_features(rebuilt, today)
    for table in (tables.SILVER_DEMAND, tables.SILVER_WEATHER, FEATURES):
        assert_same_rows(
            warehouse.read(table).drop("first_written"),
            rebuilt.read(table).drop("first_written"),
        )


def test_incremental_refresh_matches_rebuild_and_skips_unaffected_partitions(
    spark, warehouse, tmp_path
):
    times = {
        1: hourly_timestamps("2018-01-01 00:30", 480),
        2: hourly_timestamps("2018-01-01", 480),
    }

    def append_bronze(time_slice, **demand_kwargs):
        row_factories = {
            tables.BRONZE_DEMAND: partial(demand_rows, **demand_kwargs),
            tables.BRONZE_WEATHER: make_weather_rows,
        }
        for table, make_rows in row_factories.items():
            rows = [
                row | {"temp_c": float(time_slice.stop)}
                for location_id in times
                for row in make_rows(location_id, times[location_id][time_slice])
            ]
            warehouse.append(table, make_df(spark, table, rows))

    def list_unaffected_partition_files():
        output_tables = tables.SILVER_DEMAND, tables.SILVER_WEATHER, FEATURES
        return [
            sorted(Path(warehouse.path(table, date(2018, 1, 2))).iterdir())
            for table in output_tables
        ]

    append_bronze(slice(456))
    refresh_features(warehouse, date(2018, 1, 19))
    files_before = list_unaffected_partition_files()
    append_bronze(slice(456, 480))
    append_bronze(slice(96, 120, 23), demand=lambda _: 99.0, ingest_id=2)
    with corrupt_parquet_files(warehouse.path(tables.BRONZE_DEMAND, date(2018, 1, 2))):
        refresh_features(warehouse, date(2018, 1, 20))
    assert list_unaffected_partition_files() == files_before
    assert_matches_full_rebuild(warehouse, date(2018, 1, 20), tmp_path)


def test_refresh_matches_rebuild_for_skipped_changed_and_new_locations(
    spark, warehouse, tmp_path
):
    skipped_id, moved_id, deleted_day_id, backfilled_id, new_id, new_holiday_id = range(
        6
    )
    times = hourly_timestamps("2018-01-01", 96)

    def make_locations(location_ids, **overrides):
        rows = [
            {"location_id": location_id, "country_code": str(location_id)}
            | (overrides if location_id == moved_id else {})
            for location_id in location_ids
        ]
        return make_df(spark, tables.LOCATIONS, rows)

    def append_demand(rows):
        warehouse.append(
            tables.BRONZE_DEMAND, make_df(spark, tables.BRONZE_DEMAND, rows)
        )

    warehouse.overwrite(tables.LOCATIONS, make_locations(range(6)))
    append_demand(
        [
            row
            for location_id in set(range(6)) - {new_id}
            for row in demand_rows(location_id, times[24:])
        ]
    )
    refresh_features(warehouse, date(2018, 1, 4))
    append_demand(demand_rows(skipped_id, times[30:31], lambda _: 5.0, ingest_id=2))
    refresh_features(warehouse, date(2018, 1, 4), only=make_locations([moved_id]))
    assert warehouse.read(FEATURES).filter("lag_24h = 5").isEmpty()

    append_demand(demand_rows(backfilled_id, times[:5]) + demand_rows(new_id, times))
    warehouse.rewrite(
        tables.BRONZE_DEMAND,
        lambda df: df.filter(f"location_id != {deleted_day_id}"),
        [date(2018, 1, 3)],
    )
    warehouse.overwrite(
        tables.LOCATIONS, make_locations(range(6), time_zone="Asia/Tokyo")
    )
    holiday = {"country_code": str(new_holiday_id), "holiday_date": date(2018, 1, 2)}
    warehouse.overwrite(tables.HOLIDAYS, make_df(spark, tables.HOLIDAYS, [holiday]))
    refresh_features(warehouse, date(2018, 1, 4))
    assert_matches_full_rebuild(warehouse, date(2018, 1, 4), tmp_path)
