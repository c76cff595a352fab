"""Sources, sinks and triggers common to the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from morrowatt.sources.history_files import stream_lines
from morrowatt.sources.tables import RAW_DEMAND, RAW_WEATHER, Table
from morrowatt.sources.warehouse import Warehouse


def read_file_stream(
    spark: SparkSession, table: Table, input_dir: str, max_files_per_trigger: int
) -> DataFrame:
    """Stream files from ``input_dir`` using the table's schema: CSV for raw tables, Parquet otherwise."""
    if table in (RAW_DEMAND, RAW_WEATHER):
        return stream_lines(spark, table, input_dir, max_files_per_trigger)
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return table.conform(reader.parquet(input_dir))


def create_checkpointed_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a ``foreachBatch`` writer that checkpoints in the warehouse directory, so it resumes after a restart."""
    checkpoint_dir = f"{warehouse.folder}/_streams/{name}"
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
