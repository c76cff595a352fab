"""Tests for ingesting history files into bronze tables. The malformed lines are synthetic test data."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from morrowatt import session
from morrowatt.operators import cleaning
from morrowatt.plans import history
from morrowatt.plans.setup import run_setup
from morrowatt.queries import ingest_sql
from morrowatt.queries.snapshot import FEATURES
from morrowatt.sources import tables
from morrowatt.sources.history_files import get_csv_header, read_lines
from tests.support import (
    assert_same_rows,
    parse_ts,
    index_by,
    make_df,
    run_duckdb_query,
    values,
    write_csv,
)

START = date(2018, 1, 1)


def test_setup_loads_edge_cases_from_multiple_files_and_is_idempotent(
    spark, warehouse, awkward_dir, tmp_path
):
    raw_dfs = []
    for table in (tables.RAW_DEMAND, tables.RAW_WEATHER):
        rows = [
            list(row.values())
            for row in pq.read_table(f"{awkward_dir}/{table.name}.parquet").to_pylist()
        ]
        for i, chunk in enumerate([rows[:100], [], rows[100:]]):
            write_csv(tmp_path / table.name / f"{i}.csv", get_csv_header(table), chunk)
        raw_dfs.append(read_lines(spark, table, str(tmp_path / table.name)))
    output_tables = [
        tables.REJECTED_DEMAND,
        tables.BRONZE_DEMAND,
        tables.BRONZE_WEATHER,
        tables.LOAD_CURSOR,
        FEATURES,
    ]

    run_setup(warehouse, *raw_dfs, START)
    first_run_outputs = [warehouse.read(table).toArrow() for table in output_tables]
    run_setup(warehouse, *raw_dfs, START)

    for table, expected in zip(output_tables, first_run_outputs):
        assert_same_rows(warehouse.read(table), expected)
    ingest_columns = ("ingest_id", "ingested_at")
    reference_queries = {
        tables.SOURCE_DEMAND: ingest_sql.DEDUPLICATED_DEMAND_LINES,
        tables.SOURCE_WEATHER: ingest_sql.HOURLY_CITY_WEATHER,
    }
    for table, query in reference_queries.items():
        assert_same_rows(
            warehouse.read(table).drop(*ingest_columns),
            run_duckdb_query(query, awkward_dir),
        )
    assert max(values(warehouse.read(FEATURES), "ts")) == parse_ts("2018-01-01 23:00")


def test_single_location_file_loads_without_ids_and_keeps_first_duplicate(
    spark, warehouse, tmp_path
):
    rows = [
        ["2017-10-29 02:00:00+02:00", "3", "24800", ""],
        ["2017-10-29 01:00:00+01:00", "3", "1", "1"],
        ["2017-10-29 02:00:00+01:00", "3", "30500", "30000"],
        ["yesterday", "3", "2", "2"],
    ]
    path = write_csv(
        tmp_path / "demand.csv",
        ["time", "solar", "total load forecast", "total load actual"],
        rows,
    )
    history.load_demand(
        warehouse, read_lines(spark, tables.RAW_DEMAND, path, location_id=7)
    )
    assert values(
        warehouse.read(tables.SOURCE_DEMAND),
        "location_id",
        "ts",
        "demand_mw",
        "tso_forecast_mw",
    ) == [
        (7, parse_ts("2017-10-29 00:00"), None, 24800.0),
        (7, parse_ts("2017-10-29 01:00"), 30000.0, 30500.0),
    ]
    assert values(warehouse.read(tables.REJECTED_DEMAND), "time_iso") == ["yesterday"]


def test_load_fails_on_missing_column(spark, tmp_path):
    path = write_csv(
        tmp_path / "demand.csv",
        ["line_id", "location_id", "time", "total load forecast"],
        [],
    )
    with pytest.raises(ValueError, match="total load actual"):
        read_lines(spark, tables.RAW_DEMAND, path)


def test_load_fails_on_mismatched_headers(spark, tmp_path):
    header = get_csv_header(tables.RAW_DEMAND)
    row = [1] * 6
    write_csv(tmp_path / "feed" / "a.csv", header, [row])
    write_csv(tmp_path / "feed" / "b.csv", header[::-1], [row])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_lines(spark, tables.RAW_DEMAND, str(tmp_path / "feed")).collect()


def test_regional_weather_is_a_mean_of_city_means(spark):
    readings = [
        (" Barcelona", "283.15"),
        ("Barcelona\t", "285.15"),
        ("Madrid", "273.15"),
    ]
    base_row = {"location_id": 1, "dt_iso": "2015-01-01 00:00:00+01:00"}
    lines = make_df(
        spark,
        tables.RAW_WEATHER,
        [base_row | {"city_name": city, "temp_k": temp} for city, temp in readings],
    )
    assert index_by(
        cleaning.standardize_weather(lines), "city", "temp_c"
    ) == pytest.approx({"Barcelona": 11, "Madrid": 0})
    assert values(
        cleaning.aggregate_regional_weather(cleaning.parse_weather_lines(lines)),
        "temp_c",
    ) == [pytest.approx(5.5)]


@pytest.mark.parametrize("longer", ["a.csv", "b.csv"])
def test_lines_without_ids_are_ordered_by_file_name_regardless_of_file_size(
    spark, tmp_path, longer
):
    for name, value in (("a.csv", 111), ("b.csv", 222)):
        lines = [
            ["2018-01-01 00:00:00+00:00", value + i, 1]
            for i in range(500 if name == longer else 2)
        ]
        write_csv(
            tmp_path / "the history" / name,
            ["time", "total load actual", "total load forecast"],
            lines,
        )
    lines = read_lines(
        spark, tables.RAW_DEMAND, str(tmp_path / "the history"), location_id=1
    )
    assert values(cleaning.standardize_demand(lines), "demand_mw") == [111]


def test_partition_size_stays_bounded_as_input_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "FILE_BYTES_PER_PARTITION", 2000)
    isolated_spark = spark.newSession()
    table = tables.RAW_WEATHER
    for row_count in (1000, 3000):
        path = write_csv(
            tmp_path / f"{row_count}.csv",
            get_csv_header(table),
            [[line_id, *[1] * 8] for line_id in range(row_count)],
        )
        partition_ids = history._repartition_lines(
            read_lines(isolated_spark, table, path)
        ).selectExpr("spark_partition_id() AS task")
        partition_sizes = values(partition_ids.groupBy("task").count(), "count")
        assert sum(partition_sizes) == row_count and max(partition_sizes) < 150
