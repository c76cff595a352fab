"""Readers for demand and weather history, delivered as CSV files with a header row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from morrowatt.session import scale_shuffle_partitions
from morrowatt.sources.tables import Table

# Maps raw table column names to CSV header names where they differ.
HEADER_NAMES = {
    "time_iso": "time",
    "total_load_actual": "total load actual",
    "total_load_forecast": "total load forecast",
    "temp_k": "temp",
}

# RFC 4180: quotes are doubled, and quoted fields may span lines. Every file's header is checked against the schema.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_ROWS_PER_TASK = 2**33


def get_csv_header(table: Table) -> list[str]:
    return [HEADER_NAMES.get(name, name) for name in table.columns]


def read_lines(
    spark: SparkSession, table: Table, path: str, location_id: int | None = None
) -> DataFrame:
    """Read a CSV file or directory into a raw table's schema. Columns may be in any order; extra ones are ignored.

    If ``location_id`` is given, the files belong to a single grid area and need no location or line ID columns.
    Line IDs are then generated in order of file path and position within the file.

    Shuffle partitions scale up with the input size, so a longer history produces more tasks instead of larger ones.
    """
    scale_shuffle_partitions(spark, path)
    id_cols = (
        {}
        if location_id is None
        else {"location_id": lit(location_id), "line_id": _line_numbers(spark, path)}
    )
    schema = _build_file_schema(
        table,
        spark.read.options(**CSV_OPTIONS).csv(path).columns,
        provided=list(id_cols),
    )
    return _conform_to_raw_table(
        table,
        spark.read.options(**CSV_OPTIONS).schema(schema).csv(path).withColumns(id_cols),
    )


def stream_lines(
    spark: SparkSession, table: Table, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the CSV files that arrive in ``input_dir``. They must have exactly the raw table's columns."""
    reader = spark.readStream.options(**CSV_OPTIONS, maxFilesPerTrigger=files_per_batch)
    return _conform_to_raw_table(
        table,
        reader.schema(_build_file_schema(table, get_csv_header(table))).csv(input_dir),
    )


def _line_numbers(spark: SparkSession, path: str) -> Column:
    """Generate line IDs. Each file is read by one task, so the low bits of Spark's row IDs increase within it."""
    file_path = col("_metadata.file_path")
    files = sorted(
        name
        for (name,) in spark.read.format("binaryFile")
        .load(path)
        .select(file_path)
        .collect()
    )
    file_index = array_position(lit(files).cast("array<string>"), file_path) - 1
    return file_index * _ROWS_PER_TASK + monotonically_increasing_id() % _ROWS_PER_TASK


def _build_file_schema(
    table: Table, header: Sequence[str], provided: Sequence[str] = ()
) -> StructType:
    table_fields = dict(zip(get_csv_header(table), table.schema))
    missing = [
        name
        for name in table_fields
        if name not in {*header, *provided, *table.optional}
    ]
    if missing:
        raise ValueError(f"The {table.name} files lack the columns {missing}.")
    return StructType(
        [
            StructField(
                name,
                table_fields[name].dataType if name in table_fields else StringType(),
            )
            for name in header
        ]
    )


def _conform_to_raw_table(table: Table, csv_df: DataFrame) -> DataFrame:
    return table.conform(
        csv_df.withColumnsRenamed(
            {header: name for name, header in HEADER_NAMES.items()}
        )
    )
