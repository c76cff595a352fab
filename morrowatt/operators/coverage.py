"""Feed coverage and data quality checks: time ranges, gaps, stuck values, late-arriving data and station outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    date_add,
    dense_rank,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lag,
    lit,
    max_by,
    nullif,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from morrowatt.functions.times import (
    hour_number,
    hours,
    issue_time,
    seconds_past_hour,
    utc_date,
    whole_hours_between,
)
from morrowatt.operators.cleaning import average_by_city_day_partitioned
from morrowatt.operators.joins import salted_join, hint_shuffle_join
from morrowatt.operators.timegrid import find_gaps_by_block

# 2**14 buckets give distinct counts a standard error of 0.8 %.
_HLL_LG_CONFIG_K = 14


def summarize_coverage(demand_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Summarize row counts, time range, null demand and reporting cities for each location in either source table."""
    demand_stats_df = demand_df.groupBy("location_id").agg(
        count("*").alias("demand_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count_if(col("demand_mw").isNull()).alias("missing_demand"),
    )
    city_name = nullif(col("city"), lit(""))
    weather_stats_df = (
        weather_df.groupBy("location_id", "city")
        .count()
        .groupBy("location_id")
        .agg(
            F.sum("count").alias("city_hours"),
            count(city_name).alias("city_count"),
            concat_ws("|", sort_array(collect_list(city_name))).alias("cities"),
        )
    )
    defaults = {
        "demand_rows": 0,
        "missing_demand": 0,
        "city_hours": 0,
        "city_count": 0,
        "cities": "",
    }
    return demand_stats_df.join(weather_stats_df, "location_id", "full").fillna(
        defaults
    )


def find_timeline_gaps(readings_df: DataFrame) -> DataFrame:
    """Find runs of missing hourly steps between each location's first and last reading."""
    first_ts = col("first_ts")
    spans_df = readings_df.groupBy("location_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    observed_df = (
        salted_join(readings_df.select("location_id", "ts"), spans_df, "ts")
        .withColumn("step", whole_hours_between(first_ts, col("ts")))
        .filter(first_ts + hours(col("step")) == col("ts"))
    )
    # A last reading off the hourly grid can leave a trailing gap. Add a sentinel one step past the end to close it.
    sentinel_df = spans_df.withColumn(
        "step", whole_hours_between(first_ts, col("last_ts")) + 1
    )
    return (
        find_gaps_by_block(
            observed_df.drop("ts").unionByName(sentinel_df),
            ["location_id", "first_ts"],
            "step",
        )
        .select("location_id", "first_ts", inline("gaps"))
        .select(
            "location_id",
            (first_ts + hours(col("first"))).alias("gap_start"),
            (first_ts + hours(col("last"))).alias("gap_end"),
            (col("last") - col("first") + 1).alias("missing_hours"),
        )
    )


def find_stuck_runs(actuals_df: DataFrame, min_hours: int) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hourly readings with identical demand.

    The window is partitioned by location, value and offset within the hour, so it sorts at most one row per hour.
    """
    partition_cols = ["location_id", "demand_mw", "offset"]
    run_id = hour_number(col("ts")) - row_number().over(
        Window.partitionBy(partition_cols).orderBy("ts")
    )
    return (
        actuals_df.filter(col("demand_mw").isNotNull())
        .withColumn("offset", seconds_past_hour(col("ts")))
        .withColumn("run", run_id)
        .groupBy(*partition_cols, "run")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("hours"),
        )
        .filter(col("hours") >= min_hours)
        .select("location_id", "first_ts", "last_ts", "hours", "demand_mw")
    )


def compute_demand_timeliness(bronze_df: DataFrame) -> DataFrame:
    """Count the hours per location that arrived or were revised after the next morning's forecast issue time."""
    deadline = issue_time(date_add(utc_date("ts"), 1))
    is_on_time = col("ingested_at") < deadline
    hourly_df = bronze_df.groupBy("location_id", "ts").agg(
        F.min("ingested_at").alias("ingested_at"),
        max_by("demand_mw", when(is_on_time, col("ingest_id"))).alias("used_mw"),
        max_by("demand_mw", "ingest_id").alias("final_mw"),
    )
    return hourly_df.groupBy("location_id").agg(
        count("*").alias("hours"),
        count_if(~is_on_time).alias("late_hours"),
        F.max(
            when(~is_on_time, whole_hours_between(deadline, col("ingested_at")))
        ).alias("worst_delay_hours"),
        count_if(is_on_time & ~col("used_mw").eqNullSafe(col("final_mw"))).alias(
            "revised_hours"
        ),
        F.max(F.abs(col("final_mw") - col("used_mw"))).alias("largest_revision_mw"),
    )


def compute_city_availability(bronze_df: DataFrame) -> DataFrame:
    """Compute each non-null city's availability and its temperature offset from the regional mean.

    Availability is measured against the timestamps reported for the city's location.
    """
    # Both branches below reuse this shuffle. Packing the stats in one struct stops column pruning from duplicating it.
    stats_df = (
        _aggregate_station_days(bronze_df)
        .filter("utc_date IS NOT NULL")
        .repartition("location_id", "utc_date", "day")
    )
    location_window = Window.partitionBy("location_id")
    daily_count = col("size")
    timeline_df = (
        stats_df.groupBy("location_id", "utc_date")
        .agg(F.max("day")["last"].alias("size"))
        .withColumn(
            "before",
            F.sum(daily_count).over(location_window.orderBy("utc_date")) - daily_count,
        )
        .withColumn("entries", F.sum(daily_count).over(location_window))
    )
    daily_df = stats_df.join(
        hint_shuffle_join(timeline_df), ["location_id", "utc_date"]
    ).withColumn("city", col("day.city"))
    first_idx, last_idx = (
        col("before") + col("day")[field] for field in ("first", "last")
    )
    reported_hours = F.sum("day.hours")
    gap = (
        first_idx
        - lag(last_idx, 1, 0).over(
            Window.partitionBy("location_id", "city").orderBy("utc_date")
        )
        - 1
    )
    return (
        daily_df.withColumn("outage", greatest(gap, "day.outage"))
        .groupBy("location_id", "city", "entries")
        .agg(
            reported_hours.alias("reported_hours"),
            (col("entries") - reported_hours).alias("missed_hours"),
            greatest(F.max("outage"), col("entries") - F.max(last_idx)).alias(
                "longest_outage"
            ),
            try_divide(F.sum("day.offsets"), F.sum("day.measured")).alias(
                "temp_offset_c"
            ),
            # A filter on the grouping key would be pushed down to the scan, reading and shuffling the feed twice.
            (count("city") > 0).alias("is_named"),
        )
        .filter("is_named")
        .drop("entries", "is_named")
    )


def _aggregate_station_days(bronze_df: DataFrame) -> DataFrame:
    """Aggregate each city's daily readings into a ``day`` struct.

    ``first`` and ``last`` are the 1-based ranks of its first and last readings among the location's timestamps that day.
    """
    day_window = Window.partitionBy("location_id", "utc_date").orderBy("ts")
    ts_rank = col("entry")
    temp_offset = col("temp_c") - avg("temp_c").over(day_window.rangeBetween(0, 0))
    city_window = Window.partitionBy("location_id", "utc_date", "city").orderBy("entry")
    day_stats = struct(
        F.max(ts_rank).alias("last"),
        F.min(ts_rank).alias("first"),
        F.max("outage").alias("outage"),
        count("*").alias("hours"),
        F.sum("offset").alias("offsets"),
        count("offset").alias("measured"),
        "city",
    )
    return (
        average_by_city_day_partitioned(bronze_df, ["temp_c"])
        .withColumns({"entry": dense_rank().over(day_window), "offset": temp_offset})
        .withColumn("outage", ts_rank - lag(ts_rank).over(city_window) - 1)
        .groupBy("location_id", "utc_date", "city")
        .agg(day_stats.alias("day"))
        .drop("city")
    )


def approx_weather_coverage(bronze_df: DataFrame) -> DataFrame:
    """Estimate distinct locations, stations and station-hours per UTC day in a single pass over the feed."""

    def approx_distinct(key: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(key, _HLL_LG_CONFIG_K))

    has_city = col("city").isNotNull()
    return bronze_df.groupBy(utc_date("ts").alias("utc_date")).agg(
        count("*").alias("row_count"),
        count_if(col("temp_c").isNull()).alias("null_temps"),
        approx_distinct(col("location_id")).alias("location_count"),
        approx_distinct(when(has_city, xxhash64("location_id", "city"))).alias(
            "station_count"
        ),
        approx_distinct(when(has_city, xxhash64("location_id", "city", "ts"))).alias(
            "station_hours"
        ),
    )
