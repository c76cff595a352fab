"""Hourly grids: the expected timestamps for each location, split into spans of bounded length."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    struct,
    zip_with,
)

from morrowatt.functions.times import (
    hour_number,
    hours,
    floor_to_hourly_step,
    timestamp,
)
from morrowatt.session import shuffle_width

# Thirteen weeks: long enough to keep a span's lookback overhead under 10%, short enough to sort in memory.
SPAN_HOURS = 13 * 168
# Merge spans within four-week blocks, so correcting an old reading does not recompute everything after it.
_MERGE_HOURS = 4 * 168
_BITS_PER_MASK = 64


def build_hourly_grids(readings: DataFrame, through: datetime) -> DataFrame:
    """Return each location's earliest reading time (``first_ts``) and last step up to ``through`` (``last_ts``)."""
    first_ts = col("first_ts")
    return (
        readings.groupBy("location_id")
        .agg(F.min("ts").alias("first_ts"))
        .filter(first_ts <= timestamp(through))
        .withColumn("last_ts", floor_to_hourly_step(first_ts, timestamp(through)))
    )


def split_grids_into_spans(
    grids: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Split each grid into spans (``span_start`` to ``span_end``), optionally from the step in effect at ``since``."""
    first_ts = col("first_ts")
    start = (
        first_ts
        if since is None
        else coalesce(floor_to_hourly_step(first_ts, timestamp(since)), first_ts)
    )
    return split_spans_by_block(
        grids.withColumn("span_start", start).withColumnRenamed("last_ts", "span_end")
    )


def split_spans_by_block(spans: DataFrame, span_hours: int = SPAN_HOURS) -> DataFrame:
    """Split each span at multiples of ``span_hours``, adding the block index as ``block``."""
    start = col("span_start")
    end = col("span_end")
    block = col("block")
    blocks = sequence(
        floor(hour_number(start) / span_hours), floor(hour_number(end) / span_hours)
    )
    block_start = first_step_in_block(start, block, span_hours)
    return spans.withColumn("block", explode(blocks)).withColumns(
        {
            "span_start": greatest(start, block_start),
            "span_end": least(end, block_start + hours(span_hours - 1)),
        }
    )


def first_step_in_block(
    ts: Column, block: Column, span_hours: int = SPAN_HOURS
) -> Column:
    """Return the first timestamp in ``block`` on the hourly grid aligned to ``ts``."""
    return ts + hours(block * span_hours - hour_number(ts))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge ``spans`` into non-overlapping spans that cover them. Each location's spans must share one grid."""
    blocks = split_spans_by_block(spans, _MERGE_HOURS).groupBy("location_id", "block")
    return blocks.agg(
        F.min("span_start").alias("span_start"), F.max("span_end").alias("span_end")
    )


def build_hourly_spine(spans: DataFrame, lookback_hours: int = 0) -> DataFrame:
    """Explode each span into one row per hour, including a lookback that starts no earlier than ``first_ts``."""
    start = greatest(col("first_ts"), col("span_start") - hours(lookback_hours))
    # Spans are tiny until exploded, so adaptive execution would otherwise coalesce them into a few partitions.
    repartitioned = spans.repartition(
        get_shuffle_partitions(spans), "location_id", "span_start"
    )
    return repartitioned.withColumn(
        "ts", explode(sequence(start, col("span_end"), hours(1)))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return shuffle_width(df.sparkSession)


def find_gaps_by_block(
    df: DataFrame, key_cols: Sequence[str], position_col: str, *aggregates: Column
) -> DataFrame:
    """Find the ranges of integers missing between the ``position_col`` values of each series.

    Returns one row per series and block of 64 positions, with its sorted ``positions``, any extra ``aggregates``, and
    ``gaps``: the ``first`` and ``last`` position of each gap that ends in the block. Each block is aggregated into one
    bit mask, so only the masks of a series need to be sorted.
    """
    bit_mask = call_function(
        "shiftleft",
        lit(1).cast("long"),
        pmod(position_col, lit(_BITS_PER_MASK)).cast("int"),
    )
    start = col("block") * _BITS_PER_MASK
    block_positions = sequence(start, start + _BITS_PER_MASK - 1)
    present_positions = F.filter(
        block_positions, lambda _, offset: bit_get("mask", offset) == 1
    )
    prev_block_max = lag(array_max("positions")).over(
        Window.partitionBy(*key_cols).orderBy("block")
    )
    candidate_gaps = zip_with(
        "previous",
        "positions",
        lambda a, b: struct((a + 1).alias("first"), (b - 1).alias("last")),
    )
    return (
        df.groupBy(*key_cols, floor(col(position_col) / _BITS_PER_MASK).alias("block"))
        .agg(bit_or(bit_mask).alias("mask"), *aggregates)
        .withColumn("positions", present_positions)
        .withColumn("previous", array_prepend("positions", prev_block_max))
        .withColumn(
            "gaps", F.filter(candidate_gaps, lambda gap: gap["first"] <= gap["last"])
        )
        .drop("previous", "block", "mask")
    )
