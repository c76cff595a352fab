"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from morrowatt.sources.tables import Table
from morrowatt.sources.warehouse import Warehouse

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NAN = float("nan")


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the table's schema, filling omitted columns with null."""
    return table.conform(
        spark.createDataFrame(make_arrow_table(table, rows), table.schema)
    )


def populate_warehouse(
    warehouse: Warehouse, rows_by_table: dict[Table, list[dict]]
) -> None:
    for table, rows in rows_by_table.items():
        warehouse.overwrite(table, make_df(warehouse.spark, table, rows))


def write_csv(path: Path, header: list[str], rows: list[list]) -> str:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows in sorted order as tuples, or as scalars if only one column is selected."""
    selected_df = df.select(*columns or df.columns)
    return [
        row[0] if len(row) == 1 else tuple(row)
        for row in selected_df.orderBy(*selected_df.columns).collect()
    ]


def index_by(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each unique ``key`` to one column's value, a tuple of several, or the whole row if none are given."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows), f"{key} repeats"
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {row[key]: tuple(row[name] for name in columns) or row for row in rows}


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    schemas = [
        [(field.name, str(field.type)) for field in data.schema]
        for data in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]} instead of {schemas[1]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_keys = [
        (name, "ascending")
        for name, dtype in sorted(schemas[0], key=lambda column: column[1] == "double")
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, dtype in schemas[0]:
        if dtype == "double":
            matches = np.isclose(
                actual[name].fill_null(-1e300),
                expected[name].fill_null(-1e300),
                rtol=1e-9,
                atol=1e-7,
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual[name].to_pylist(), expected[name].to_pylist()
                    )
                ],
                dtype=bool,
            )
        mismatch_indices = np.flatnonzero(~matches)
        assert not mismatch_indices.size, (
            f"{name} differs in {mismatch_indices.size} rows, first "
            f"{actual.take(mismatch_indices[:1]).to_pylist()} instead of {expected.take(mismatch_indices[:1]).to_pylist()}"
        )


def hourly_timestamps(start: str, count: int) -> list[datetime]:
    return [parse_ts(start) + step * HOUR for step in range(count)]


def seasonal_demand(ts: datetime) -> float:
    """Return synthetic demand with a daily cycle and a weekend dip."""
    return (
        28_000 + 4_000 * math.sin(ts.hour / 24 * math.tau) - 3_000 * (ts.weekday() >= 5)
    )


def demand_rows(
    location_id: int,
    timestamps: list[datetime],
    demand: Callable = seasonal_demand,
    ingest_id: int = 1,
) -> list[dict]:
    return [
        {
            "location_id": location_id,
            "ts": ts,
            "demand_mw": demand(ts),
            "tso_forecast_mw": 1.01 * seasonal_demand(ts),
        }
        | {"ingest_id": ingest_id, "ingested_at": ts}
        for ts in timestamps
    ]


def make_weather_rows(
    location_id: int, timestamps: list[datetime], cities: str = "ABCDE"
) -> list[dict]:
    return [
        {
            "location_id": location_id,
            "ts": ts,
            "city": city,
            "temp_c": 15.0,
            "ingest_id": 1,
            "ingested_at": ts,
        }
        for ts in timestamps
        for city in cities
    ]


def make_constant_model(
    location_id: int, version: str, prediction: float, holdout_mape: str = "2.0000"
) -> dict:
    return {
        "location_id": location_id,
        "model_version": version,
        "tags": {"holdout_mape": holdout_mape},
        "trees": [[{"leaf_mw": prediction}]],
    }


def make_alias_events(*events: tuple[int, str, str]) -> list[dict]:
    columns = ("location_id", "alias_name", "model_version")
    return [
        dict(
            zip(columns, event), alias_event_id=event_id, set_at=parse_ts("2017-01-01")
        )
        for event_id, event in enumerate(events)
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crash_on_call(target: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch ``target.name`` to crash on invocation number ``call`` (1-based) and assert that the block fails."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def maybe_crash(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with mock.patch.object(target, name, maybe_crash), pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        yield


@contextmanager
def corrupt_parquet_files(directory: str) -> Iterator[None]:
    """Corrupt a directory's Parquet files for the duration of the block so that reading them fails."""
    original_contents = {
        file: file.read_bytes() for file in Path(directory).glob("*.parquet")
    }
    assert original_contents
    for file, data in original_contents.items():
        file.write_bytes(bytes(len(data)))
    yield
    for file, data in original_contents.items():
        file.write_bytes(data)
