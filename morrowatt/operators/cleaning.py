"""Parse raw lines into typed source rows and reduce the bronze feeds to one silver row per location and hour.

Deduplication uses aggregation instead of window ranking, so memory per key is constant regardless of duplicate count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, max_by, min_by, when

from morrowatt.functions.parsing import (
    kelvin_to_celsius,
    parse_number,
    parse_utc,
    strip_label,
)
from morrowatt.functions.times import utc_date
from morrowatt.settings import WEATHER_MEASURES

DEMAND_MEASURES = ("demand_mw", "tso_forecast_mw")


def parse_demand_lines(raw_df: DataFrame) -> DataFrame:
    """Parse each demand line into a typed row. ``ts`` is null for invalid timestamps."""
    return raw_df.select(
        "location_id",
        parse_utc(col("time_iso")).alias("ts"),
        parse_number(col("total_load_actual")).alias("demand_mw"),
        parse_number(col("total_load_forecast")).alias("tso_forecast_mw"),
        "line_id",
    )


def parse_weather_lines(raw_df: DataFrame) -> DataFrame:
    """Parse each weather line into a typed row with temperature in Celsius. ``ts`` is null for invalid timestamps."""
    return raw_df.select(
        "location_id",
        parse_utc(col("dt_iso")).alias("ts"),
        strip_label(col("city_name")).alias("city"),
        kelvin_to_celsius(parse_number(col("temp_k"))).alias("temp_c"),
        *(
            parse_number(col(measure)).alias(measure)
            for measure in WEATHER_MEASURES
            if measure != "temp_c"
        ),
    )


def filter_invalid_timestamps(raw_df: DataFrame, ts_col: str) -> DataFrame:
    """Return the raw lines whose timestamp cannot be parsed."""
    return raw_df.filter(parse_utc(col(ts_col)).isNull())


def deduplicate_demand_lines(parsed_df: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``line_id`` per location and timestamp, even if its values are null."""
    return _group_by_hour(parsed_df).agg(
        *(min_by(measure, "line_id").alias(measure) for measure in DEMAND_MEASURES),
        F.min("line_id").alias("line_id"),
    )


def standardize_demand(raw_df: DataFrame) -> DataFrame:
    """Parse and deduplicate demand history to one row per location and UTC timestamp."""
    return deduplicate_demand_lines(parse_demand_lines(raw_df))


def standardize_weather(raw_df: DataFrame) -> DataFrame:
    """Parse weather history into one row per location, UTC timestamp and city, averaging duplicates."""
    return average_by_city(parse_weather_lines(raw_df)).drop("readings")


def get_latest_demand(bronze_df: DataFrame) -> DataFrame:
    """Return the most recently ingested actuals per location and ``ts``, including corrections to null."""
    return _group_by_hour(bronze_df).agg(
        *(max_by(measure, "ingest_id").alias(measure) for measure in DEMAND_MEASURES),
        F.max("ingest_id").alias("ingest_id"),
    )


def average_by_city(
    weather_df: DataFrame, measures: Sequence[str] = WEATHER_MEASURES, *extra_keys: str
) -> DataFrame:
    return _group_by_hour(weather_df, "city", *extra_keys).agg(
        *(avg(measure).alias(measure) for measure in measures),
        count("*").alias("readings"),
    )


def average_by_city_day_partitioned(
    bronze_df: DataFrame, measures: Sequence[str] = WEATHER_MEASURES
) -> DataFrame:
    """Run ``average_by_city`` partitioned by location and ``utc_date``, so per-day steps avoid a second shuffle."""
    readings_df = bronze_df.select(
        "location_id", utc_date("ts").alias("utc_date"), "city", "ts", *measures
    )
    return average_by_city(
        readings_df.repartition("location_id", "utc_date"), measures, "utc_date"
    )


def aggregate_regional_weather(
    bronze_df: DataFrame, measures: Sequence[str] = WEATHER_MEASURES
) -> DataFrame:
    """Average the city means per location and ``ts``, weighting cities equally regardless of reporting frequency."""
    grouped = average_by_city_day_partitioned(bronze_df, measures).groupBy(
        "location_id", "utc_date", "ts"
    )
    return grouped.agg(
        *(avg(measure).alias(measure) for measure in measures),
        F.sum("readings").alias("readings"),
        count("city").alias("city_count"),
    ).drop("utc_date")


def _group_by_hour(df: DataFrame, *extra_keys: str) -> GroupedData:
    """Group by location, ``ts`` and any extra keys, dropping rows with a null location or ``ts``.

    Joins push null filters down to their own branch only. Filtering here lets all branches reuse one scan and shuffle.
    """
    return df.filter("location_id IS NOT NULL AND ts IS NOT NULL").groupBy(
        "location_id", "ts", *extra_keys
    )


def audit_parsed_lines(
    parsed_df: DataFrame, key_cols: Sequence[str], measure: str
) -> DataFrame:
    """Count the rejected, duplicate and loaded lines per location."""
    key_counts_df = parsed_df.groupBy("location_id", *key_cols).agg(
        count("*").alias("lines"),
        count_if(col(measure).isNull()).alias("without_number"),
    )
    has_valid_ts = col("ts").isNotNull()
    return key_counts_df.groupBy("location_id").agg(
        F.sum("lines").alias("line_count"),
        F.sum(when(has_valid_ts, 0).otherwise(col("lines"))).alias("bad_times"),
        F.sum(when(has_valid_ts, col("lines") - 1).otherwise(0)).alias("repeats"),
        count_if(has_valid_ts).alias("loaded_rows"),
        F.sum(when(has_valid_ts, col("without_number")).otherwise(0)).alias(
            "bad_numbers"
        ),
    )
