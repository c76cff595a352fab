import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import raise_error

from morrowatt.sources.tables import LOCATIONS, SILVER_DEMAND
from morrowatt.sources.warehouse import Warehouse
from tests.support import (
    NAN,
    parse_ts,
    demand_rows,
    make_df,
    hourly_timestamps,
    crash_on_call,
    values,
)

FIRST, SECOND = date(2018, 1, 1), date(2018, 1, 2)


@pytest.fixture
def readings(spark):
    def make_readings(*rows):
        records = [
            {
                "location_id": location_id,
                "ts": parse_ts(f"{day}"),
                "demand_mw": demand_mw,
            }
            for location_id, day, demand_mw in rows
        ]
        return make_df(spark, SILVER_DEMAND, records)

    return make_readings


@pytest.fixture(params=[1, 5])
def filled(warehouse, readings, request):
    warehouse.create_namespace(location_buckets=request.param)
    warehouse.overwrite(
        SILVER_DEMAND, readings((1, FIRST, 1.0), (2, FIRST, 2.0), (1, SECOND, 3.0))
    )
    return warehouse


def read_stored_rows(warehouse):
    rows = values(warehouse.read(SILVER_DEMAND), "location_id", "ts", "demand_mw")
    return [(location_id, ts.date(), demand_mw) for location_id, ts, demand_mw in rows]


def list_partition_files(warehouse, day=None):
    return sorted(Path(warehouse.path(SILVER_DEMAND, day)).rglob("*.parquet"))


def test_unknown_environment_is_rejected(spark):
    with pytest.raises(ValueError, match="staging"):
        Warehouse(spark, "anywhere", "staging")


def test_missing_table_reads_as_empty_and_is_not_created_by_empty_append(
    warehouse, readings
):
    warehouse.append(SILVER_DEMAND, readings())
    assert not warehouse.exists(SILVER_DEMAND)
    assert (warehouse.read(SILVER_DEMAND).columns, read_stored_rows(warehouse)) == (
        SILVER_DEMAND.columns,
        [],
    )


def test_upsert_replaces_by_key_without_rewriting_other_partitions(filled, readings):
    files_before = list_partition_files(filled, SECOND)
    for _ in range(2):
        filled.upsert(SILVER_DEMAND, readings((1, FIRST, NAN), (3, FIRST, 4.0)))
        assert read_stored_rows(filled) == [
            (1, FIRST, None),
            (1, SECOND, 3.0),
            (2, FIRST, 2.0),
            (3, FIRST, 4.0),
        ]
    assert list_partition_files(filled, SECOND) == files_before
    assert not list(Path(filled.folder, "_staging").rglob("*.parquet"))


def test_replace_day_clears_partition_when_no_rows_match(filled, readings):
    filled.replace_day(SILVER_DEMAND, FIRST, readings((9, SECOND, 9.0)))
    assert read_stored_rows(filled) == [(1, SECOND, 3.0)]


def test_rewrite_can_clear_partition(filled):
    filled.rewrite(
        SILVER_DEMAND, lambda df: df.filter("location_id = 2"), [FIRST, SECOND]
    )
    assert read_stored_rows(filled) == [(2, FIRST, 2.0)]


def test_upsert_crash_after_partition_delete_loses_no_data(filled, readings):
    with crash_on_call(DataFrameWriter, "parquet", call=2):
        filled.upsert(SILVER_DEMAND, readings((1, FIRST, 5.0)))
    [partition_dir] = {
        file.parent
        for file in list_partition_files(filled, FIRST)
        if 1 in pq.read_table(file)["location_id"].to_pylist()
    }
    shutil.rmtree(partition_dir)
    assert read_stored_rows(filled) == [
        (1, FIRST, 5.0),
        (1, SECOND, 3.0),
        (2, FIRST, 2.0),
    ]
    filled.upsert(SILVER_DEMAND, readings((1, FIRST, 5.0)))
    assert read_stored_rows(filled) == [
        (1, FIRST, 5.0),
        (1, SECOND, 3.0),
        (2, FIRST, 2.0),
    ]


def test_failed_or_interrupted_overwrite_never_leaves_table_empty(filled, readings):
    rows_before = read_stored_rows(filled)
    failing_df = readings((7, FIRST, 7.0)).withColumn(
        "demand_mw", raise_error("broken input")
    )
    with pytest.raises(Exception, match="broken input"):
        filled.overwrite(SILVER_DEMAND, failing_df)
    assert read_stored_rows(filled) == rows_before
    with crash_on_call(DataFrameWriter, "parquet", call=2):
        filled.overwrite(SILVER_DEMAND, readings((7, FIRST, 7.0)))
    shutil.rmtree(filled.path(SILVER_DEMAND))
    assert read_stored_rows(filled) == [(7, FIRST, 7.0)]


def test_published_catalog_name_reflects_later_writes(spark, filled, readings):
    filled.publish_names("spark_catalog.energy_dev", [SILVER_DEMAND, LOCATIONS])
    filled.append(SILVER_DEMAND, readings((1, date(2018, 1, 3), 4.0)))
    assert (
        spark.sql("SELECT sum(demand_mw) FROM energy_dev.silver_demand").first()[0]
        == 10
    )
    assert not spark.catalog.tableExists("energy_dev.locations")


def test_only_missing_keys_are_appended(filled, readings):
    for _ in range(2):
        filled.append_missing(
            SILVER_DEMAND, readings((1, FIRST, 9.0), (2, SECOND, 4.0))
        )
    assert read_stored_rows(filled) == [
        (1, FIRST, 1.0),
        (1, SECOND, 3.0),
        (2, FIRST, 2.0),
        (2, SECOND, 4.0),
    ]


def test_rows_are_sorted_by_location_and_timestamp_within_files(spark, warehouse):
    times = hourly_timestamps("2018-01-01", 48)[::-1]
    warehouse.overwrite(
        SILVER_DEMAND,
        make_df(spark, SILVER_DEMAND, demand_rows(2, times) + demand_rows(1, times)),
    )
    assert len(list_partition_files(warehouse)) == 2
    for file in list_partition_files(warehouse):
        keys = [
            (row["location_id"], row["ts"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert keys == sorted(keys)


def test_externally_supplied_table_is_read_only(spark, tmp_path):
    locations = make_df(spark, LOCATIONS, [{"location_id": 7}])
    warehouse = Warehouse(spark, str(tmp_path), "uat", {LOCATIONS: locations})
    assert values(warehouse.read(LOCATIONS), "location_id") == [7]
    with pytest.raises(ValueError, match="cannot be changed"):
        warehouse.overwrite(LOCATIONS, locations)


def test_day_by_day_write_preserves_input_partitioning(warehouse, readings):
    df = (
        readings((1, FIRST, 1.0), (2, FIRST, 2.0))
        .repartitionByRange(2, "location_id")
        .localCheckpoint()
    )
    warehouse.overwrite(replace(SILVER_DEMAND, day_by_day=True), df)
    assert len(list_partition_files(warehouse, FIRST)) == 2
    assert read_stored_rows(warehouse) == [(1, FIRST, 1.0), (2, FIRST, 2.0)]


def test_tables_use_zstd_compression(filled):
    files = list(Path(filled.folder).rglob("*.parquet"))
    assert files and all(file.name.endswith(".zstd.parquet") for file in files)
