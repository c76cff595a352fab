"""Check that sketch-based queries match exact results within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from morrowatt.operators import coverage
from morrowatt.queries import (
    exploration,
    monitoring,
    monitoring_sql,
    quality,
    quality_sql,
    snapshot_sql,
)
from tests.support import index_by, run_duckdb_query


def assert_quantiles(estimates, probabilities, population, tolerance):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities):
        assert np.mean(population < estimate - 1e-9) <= probability + tolerance
        assert np.mean(population <= estimate + 1e-9) >= probability - tolerance


def test_demand_quartiles_are_within_rank_error_bound(spark, data_dir):
    actuals = run_duckdb_query(
        f"FROM {snapshot_sql.ACTUALS} WHERE demand_mw IS NOT NULL", data_dir
    ).to_pandas()
    series = {
        str(location_id): demand
        for location_id, demand in actuals.groupby("location_id").demand_mw
    } | {"all": actuals.demand_mw}
    results = index_by(exploration.approx_demand_quartiles(spark, data_dir), "series")
    assert results.keys() == series.keys()
    for name, row in results.items():
        assert (row.value_count, row.min_mw, row.max_mw) == (
            len(series[name]),
            series[name].min(),
            series[name].max(),
        )
        assert_quantiles(
            (row.q1_mw, row.median_mw, row.q3_mw), (0.25, 0.5, 0.75), series[name], 0.01
        )


def test_error_quantiles_are_within_rank_error_bound(spark, data_dir):
    errors = (
        run_duckdb_query(monitoring_sql.HOURLY_ERRORS, data_dir)
        .to_pandas()
        .groupby(["forecast_date", "forecaster"])
    )
    results = monitoring.approx_error_quantiles(spark, data_dir).collect()
    assert len(results) == errors.ngroups
    for row in results:
        population = errors.get_group((row.forecast_date, row.forecaster))["value"]
        assert row.value_count == len(population)
        assert_quantiles(
            (row.p50, row.p90, row.p99), (0.5, 0.9, 0.99), population, 0.002
        )


def test_weather_coverage_is_within_five_percent(spark, data_dir):
    results = index_by(quality.approx_weather_coverage(spark, data_dir), "utc_date")
    exact = run_duckdb_query(quality_sql.EXACT_WEATHER_COVERAGE, data_dir).to_pylist()
    assert len(results) == len(exact)
    for day, row_count, null_temps, *distinct_counts in (row.values() for row in exact):
        assert results[day][1:3] == (row_count, null_temps)
        assert list(results[day][3:]) == pytest.approx(distinct_counts, rel=0.05, abs=1)


def test_weather_coverage_is_accurate_when_sketches_exceed_exact_mode(spark):
    weather_df = spark.range(600_000).select(
        expr("id div 6").alias("location_id"),
        (col("id") % 3).cast("string").alias("city"),
        expr("TIMESTAMP_NTZ '2018-01-01' + INTERVAL 1 HOUR * (id % 2)").alias("ts"),
        lit(1.0).alias("temp_c"),
    )
    assert coverage.approx_weather_coverage(weather_df).first()[3:] == pytest.approx(
        (100_000, 300_000, 600_000), rel=0.05
    )
