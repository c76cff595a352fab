"""Test report queries on small inputs against hand-calculated expected values."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, dayofyear
from pytest import approx

from morrowatt.operators.accuracy import with_intervals
from morrowatt.queries import exploration, features, monitoring, quality, registry
from morrowatt.queries.snapshot import Snapshot
from morrowatt.sources import tables
from tests.support import (
    DAY,
    HOUR,
    NAN,
    make_arrow_table,
    parse_ts,
    index_by,
    make_constant_model,
    values,
)

START = parse_ts("2018-01-01")
INPUT_TABLES = [
    *(
        tables.LOCATIONS,
        tables.HOLIDAYS,
        tables.BRONZE_DEMAND,
        tables.BRONZE_WEATHER,
        tables.FORECASTS,
    ),
    *(
        tables.INFERENCE_LOG,
        tables.MODEL_VERSIONS,
        tables.MODEL_ALIASES,
        tables.TUNING_TRIALS,
    ),
]


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given tables. Omitted tables are empty, and location_id defaults to 1."""

    def run_query(query, *args, **rows_by_table):
        for table in INPUT_TABLES:
            rows = [
                {"location_id": 1} | row for row in rows_by_table.get(table.name, [])
            ]
            pq.write_table(
                make_arrow_table(table, rows), tmp_path / f"{table.name}.parquet"
            )
        return query(spark, str(tmp_path), *args)

    return run_query


def make_readings(demand_by_hour, ingest_id=1, **extra_fields):
    pairs = (
        demand_by_hour.items()
        if isinstance(demand_by_hour, dict)
        else enumerate(demand_by_hour)
    )
    return [
        {"ts": START + hour * HOUR, "demand_mw": value, "ingest_id": ingest_id}
        | extra_fields
        for hour, value in pairs
    ]


def make_stump(feature, threshold, left, right):
    split = {
        "feature": feature,
        "threshold": threshold,
        "null_left": True,
        "left_node": 1,
        "right_node": 2,
    }
    return [split, {"leaf_mw": left}, {"leaf_mw": right}]


def test_describe_demand_interpolates_quartiles_and_applies_null_correction(report):
    demand = make_readings([10, 20, 30, 60, 999, NAN]) + make_readings(
        {4: None}, ingest_id=2
    )
    summary_df = report(exploration.describe_demand, bronze_demand=demand)
    assert values(summary_df) == [
        (1, 4, 30, approx(math.sqrt(1400 / 3)), 10, 17.5, 25, 37.5, 60)
    ]


def test_benchmark_holdout_excludes_two_week_boundary(report):
    demand = make_readings(
        {0: 50, 1: 0, 2: -100, 336: 125, 400: None}, tso_forecast_mw=100
    )
    errors_df = report(exploration.benchmark_error, bronze_demand=demand)
    assert values(errors_df) == [(1, 3, approx(320 / 3), 2, approx(110))]


def test_daily_mean_demand_includes_days_without_rows(report):
    daily_df = report(
        exploration.daily_mean_demand,
        bronze_demand=make_readings({0: 10, 23.5: 30, 48: None}),
    )
    assert values(daily_df, "utc_date", "value_count", "mean_mw") == [
        (date(2018, 1, 1), 2, 20),
        (date(2018, 1, 2), 0, None),
        (date(2018, 1, 3), 0, None),
    ]


def test_hourly_profile_classifies_weekends_in_local_time(report):
    profile_df = report(
        exploration.hourly_profile,
        bronze_demand=make_readings({23: 10, 47.5: 30, 119: 70}),
    )
    assert values(profile_df) == [(1, 0, 20, 70)]


def test_autocorrelation_keeps_lag_pairs_aligned_across_gaps(report):
    demand = make_readings({0: 1, 1: 2, 5: 3, 24: 6, 25: 4, 29: 2, 48: 7, 49: 7})
    stats_by_lag = index_by(
        report(exploration.lag_autocorrelation, bronze_demand=demand),
        "lag_hours",
        "pairs",
        "correlation",
    )
    assert stats_by_lag == {
        24: (5, approx(6.8 / math.sqrt(14.8 * 18.8))),
        48: (2, None),
        168: (0, None),
    }


def test_timeline_gaps_treats_nulls_as_present_and_ignores_unaligned_timestamps(report):
    gaps_df = report(
        quality.timeline_gaps,
        bronze_demand=make_readings({0: 1, 1: None, 2.5: 1, 4: 1, 6: 1}),
    )
    assert values(gaps_df) == [
        (1, START + 2 * HOUR, START + 3 * HOUR, 2),
        (1, START + 5 * HOUR, START + 5 * HOUR, 1),
    ]


def test_city_outage_counts_timeline_entries_including_leading_gap(report):
    observations = [("A", hour, 10) for hour in (0, 1, 50, 51)] + [
        ("B", 50, 13),
        ("B", 50, 15),
        (None, 60, 0),
    ]
    weather = [
        {"city": city, "ts": START + hour * HOUR, "temp_c": temp_c}
        for city, hour, temp_c in observations
    ]
    assert values(report(quality.city_availability, bronze_weather=weather)) == [
        (1, "A", 4, 1, 1, -0.5),
        (1, "B", 1, 4, 2, 2),
    ]


def test_missing_hour_ends_stuck_demand_run(report):
    runs_df = report(
        quality.stuck_demand_runs,
        bronze_demand=make_readings({hour: 5 for hour in range(12) if hour != 5}),
    )
    assert values(runs_df) == [(1, START + 6 * HOUR, START + 11 * HOUR, 6, 5)]


def test_reading_ingested_at_issue_time_is_late(report):
    deadline = START + 29 * HOUR
    demand = make_readings([10, 10], ingested_at=deadline - HOUR) + make_readings(
        {1: 14, 2: 9}, 2, ingested_at=deadline
    )
    demand += make_readings({3: 9}, 3, ingested_at=deadline + 7 * HOUR)
    assert values(report(quality.demand_timeliness, bronze_demand=demand)) == [
        (1, 4, 2, 7, 1, 4)
    ]


def test_inference_drift_skips_empty_windows_and_clamps_outliers_to_edge_bins(report):
    predictions = [(0, 10_000), (0, 12_000), (1, NAN), (2, 11_999), (2, 1)]
    log = [
        {"scored_at": START + day * DAY, "predicted_mw": value}
        for day, value in predictions
    ]
    [row] = (
        report(monitoring.inference_drift, inference_log=log)
        .filter("granularity = '1 day'")
        .collect()
    )
    expected_psi = 0.5 * math.log(2) + 0.4999 * math.log(5000)
    assert (row.previous_start, row.mean_change, row.ks, row.psi) == (
        START,
        -5000,
        0.5,
        approx(expected_psi),
    )


def test_feature_drift_computes_ks_statistic(report):
    temp_by_hour = {0: 1, 1: 2, 2: 3, 3: 4, 24: 3, 25: 9, 48: 99}
    weather = [
        {"ts": START + hour * HOUR, "temp_c": value}
        for hour, value in temp_by_hour.items()
    ]
    drift_df = report(
        features.feature_drift,
        date(2018, 1, 2),
        1,
        bronze_demand=make_readings([7]),
        bronze_weather=weather,
    )
    stats_by_feature = index_by(
        drift_df,
        "feature_name",
        "base_count",
        "recent_count",
        "base_mean",
        "recent_mean",
        "ks",
    )
    assert (stats_by_feature["temp_c"], stats_by_feature["lag_24h"]) == (
        (4, 2, 2.5, 6, 0.5),
        (0, 1, None, 7, None),
    )


def test_correction_is_visible_only_from_next_issue_time(report):
    demand = make_readings([10], ingested_at=START + 28 * HOUR) + make_readings(
        [20], 2, ingested_at=START + 29 * HOUR
    )
    rows_by_ts = index_by(
        report(features.features_as_known, date(2018, 1, 2), bronze_demand=demand), "ts"
    )
    assert (rows_by_ts[START + DAY].lag_24h, rows_by_ts[START + DAY].restated) == (
        10,
        True,
    )
    assert (
        rows_by_ts[START + 2 * DAY].lag_48h,
        rows_by_ts[START + 2 * DAY].restated,
    ) == (20, False)


def test_promotion_accepts_exact_margin_and_ignores_rejected_versions(report):
    error_by_version = {
        "8": "nan",
        "9": "3.0000",
        "10": "2.9800",
        "11": "2.9700",
        "12": None,
    }
    versions = [
        make_constant_model(1, version, 1.0, error)
        for version, error in error_by_version.items()
    ]
    replay_df = report(registry.replay_promotions, model_versions=versions).filter(
        "margin_pct = 1"
    )
    assert index_by(replay_df, "model_version", "champion_before", "promoted") == {
        "8": (None, True),
        "9": ("8", True),
        "10": ("9", False),
        "11": ("9", True),
        "12": ("11", False),
    }


def test_best_trial_deduplicates_and_breaks_ties_by_earliest_trial(report):
    scores = [
        ("a", 0, 2.0),
        ("a", 2, 1.0),
        ("a", 1, 1.0),
        ("a", 1, 1.0),
        ("a", 3, NAN),
        ("b", 4, None),
    ]
    trials = [
        {
            "run_id": run_id,
            "trial_id": 9 - trial_no,
            "trial_no": trial_no,
            "val_mape": mape,
        }
        for run_id, trial_no, mape in scores
    ]
    best_by_run = index_by(
        report(registry.best_trial, tuning_trials=trials),
        "run_id",
        "trials",
        "scored_trials",
        "trial_no",
    )
    assert best_by_run == {"a": (4, 3, 1), "b": (1, 0, None)}


def test_degradation_episode_spans_unscored_days_and_ends_when_error_equals_threshold(
    report,
):
    error_by_day = {1: 30, 2: None, 4: 50, 7: 30, 8: 25, 9: 30, 10: 30}
    log = [
        {
            "forecast_date": date(2018, 1, day),
            "model_version": "1",
            "actual_mw": 100,
            "predicted_mw": error and 100 + error,
        }
        for day, error in error_by_day.items()
    ]
    episodes_df = report(
        monitoring.degradation_episodes,
        inference_log=log,
        model_versions=[make_constant_model(1, "1", 1, "20")],
    )
    assert values(episodes_df) == [
        (1, date(2018, 1, 1), date(2018, 1, 7), date(2018, 1, 7), 3, 50, False)
    ]


def test_forecast_intervals_scale_prediction_by_historical_ratios(report):
    log = [
        {
            "forecast_date": date(2018, 1, 1),
            "predicted_mw": 100,
            "actual_mw": 90 + 2 * step,
        }
        for step in range(11)
    ]
    forecasts = [
        {"forecast_date": date(2018, 1, day), "target_hour": START, "predicted_mw": 200}
        for day in (1, 2)
    ]
    intervals_df = report(
        monitoring.forecast_intervals, inference_log=log, demand_forecasts=forecasts
    )
    assert values(intervals_df, "low_mw", "high_mw") == [(approx(184), approx(216))]


def test_interval_coverage_is_near_nominal_on_holdout_days(spark, sample_dir):
    log_df = (
        Snapshot(spark, sample_dir)
        .read(tables.INFERENCE_LOG)
        .filter("predicted_mw > 0 AND actual_mw > 0")
    )
    is_holdout = dayofyear("forecast_date") % 3 == 0
    intervals_df = with_intervals(
        log_df.filter(is_holdout), log_df.filter(~is_holdout), 0.8
    )
    is_covered = col("actual_mw").between(col("low_mw"), col("high_mw"))
    assert intervals_df.agg(avg(is_covered.cast("int"))).first()[0] == approx(
        0.8, abs=0.05
    )
