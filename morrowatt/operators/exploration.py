"""Exploratory analysis of demand: distribution, seasonality and baseline forecast errors."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    floor,
    hour,
    inline,
    lead,
    lit,
    percentile_approx,
    sequence,
    stddev_samp,
    struct,
    weekday,
    when,
)

from morrowatt.functions.metrics import correlation, mape, pair_count, percentage_error
from morrowatt.functions.times import hour_number, seconds_past_hour, utc_date
from morrowatt.operators.calendar import SATURDAY, local_time, locales
from morrowatt.operators.joins import salted_join, hint_shuffle_join
from morrowatt.operators.labels import compute_cutoffs
from morrowatt.operators.quantiles import exact_quantiles

QUARTILES = {"q1_mw": 0.25, "median_mw": 0.5, "q3_mw": 0.75}
_QUARTILE_SKETCH_ACCURACY = 500


def describe_demand(actuals_df: DataFrame) -> DataFrame:
    """Compute the exact count, mean, sample standard deviation, min, max and quartiles of demand per location."""
    stats_df = actuals_df.groupBy("location_id").agg(
        count("demand_mw").alias("value_count"),
        avg("demand_mw").alias("mean_mw"),
        stddev_samp("demand_mw").alias("std_mw"),
        F.min("demand_mw").alias("min_mw"),
        F.max("demand_mw").alias("max_mw"),
    )
    summary_df = stats_df.join(
        exact_quantiles(actuals_df, "demand_mw", QUARTILES), "location_id", "left"
    )
    return summary_df.select(
        "location_id",
        "value_count",
        "mean_mw",
        "std_mw",
        "min_mw",
        *QUARTILES,
        "max_mw",
    )


def approx_quartiles(actuals_df: DataFrame) -> DataFrame:
    """Estimate demand quartiles per location and overall (series ``all``) using mergeable sketches."""
    summary_df = (
        actuals_df.filter(col("demand_mw").isNotNull())
        .rollup("location_id")
        .agg(
            count("*").alias("value_count"),
            F.min("demand_mw").alias("min_mw"),
            percentile_approx(
                "demand_mw", list(QUARTILES.values()), _QUARTILE_SKETCH_ACCURACY
            ).alias("quartiles"),
            F.max("demand_mw").alias("max_mw"),
        )
    )
    return summary_df.select(
        coalesce(col("location_id").cast("string"), lit("all")).alias("series"),
        "value_count",
        "min_mw",
        *(col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)),
        "max_mw",
    )


def compute_benchmark_error(actuals_df: DataFrame, holdout_days: int) -> DataFrame:
    """Compute the grid operator's (TSO) forecast MAPE per location over the full history and the holdout period."""
    error = percentage_error("tso_forecast_mw", "demand_mw")
    holdout_error = when(col("ts") > col("cutoff"), error)
    return (
        salted_join(
            actuals_df,
            compute_cutoffs(
                actuals_df.filter(col("demand_mw").isNotNull()), holdout_days
            ),
            "ts",
        )
        .groupBy("location_id")
        .agg(
            count(error).alias("scored_hours"),
            avg(error).alias("tso_mape"),
            count(holdout_error).alias("holdout_hours"),
            avg(holdout_error).alias("holdout_tso_mape"),
        )
    )


def compute_daily_means(actuals_df: DataFrame) -> DataFrame:
    """Compute mean demand per location and UTC day, filling date gaps with a zero count and a null mean."""
    daily_df = actuals_df.groupBy("location_id", utc_date("ts").alias("day")).agg(
        count("demand_mw").alias("value_count"), avg("demand_mw").alias("mean_mw")
    )
    fill_end_date = date_sub(
        lead("day").over(Window.partitionBy("location_id").orderBy("day")), 1
    )
    is_observed = col("utc_date") == col("day")
    return (
        daily_df.withColumn("through", coalesce(fill_end_date, col("day")))
        .withColumn("utc_date", explode(sequence("day", "through")))
        .select(
            "location_id",
            "utc_date",
            when(is_observed, col("value_count")).otherwise(0).alias("value_count"),
            when(is_observed, col("mean_mw")).alias("mean_mw"),
        )
    )


def compute_hourly_profile(
    actuals_df: DataFrame, locations_df: DataFrame, default_tz: str
) -> DataFrame:
    """Compute mean weekday and weekend demand per location and local hour."""
    is_weekend = weekday("local_time") >= SATURDAY
    return (
        salted_join(
            actuals_df.filter(col("demand_mw").isNotNull()), locales(locations_df), "ts"
        )
        .withColumn("local_time", local_time("ts", default_tz))
        .groupBy("location_id", hour("local_time").alias("hour_of_day"))
        .agg(
            avg(when(~is_weekend, col("demand_mw"))).alias("weekday_mw"),
            avg(when(is_weekend, col("demand_mw"))).alias("weekend_mw"),
        )
    )


def add_demand_lags(actuals_df: DataFrame, lags_hours: Sequence[int]) -> DataFrame:
    """Add ``lag_<n>h`` columns with the demand exactly ``n`` hours earlier. Readings need not be on the hour.

    A reading and its lags share the same phase modulo the GCD of the lags, so the window is partitioned by phase. With
    daily and weekly lags, each partition holds one reading per day. Range frames avoid the need for a time spine.
    """
    phase_cols = {
        "hour": hour_number(col("ts")),
        "seconds": seconds_past_hour(col("ts")),
    }
    phase_window = Window.partitionBy(
        "location_id", "hour_in_period", "seconds"
    ).orderBy("hour")
    lag_cols = {
        f"lag_{lag}h": F.max("demand_mw").over(phase_window.rangeBetween(-lag, -lag))
        for lag in lags_hours
    }
    return (
        actuals_df.withColumns(phase_cols)
        .withColumn("hour_in_period", col("hour") % math.gcd(*lags_hours))
        .withColumns(lag_cols)
        .drop(*phase_cols, "hour_in_period")
    )


def compute_lag_autocorrelation(
    actuals_df: DataFrame, lags_hours: Sequence[int]
) -> DataFrame:
    """Compute the autocorrelation of demand per location and lag."""
    lag_stats = [
        struct(
            lit(lag).alias("lag_hours"),
            pair_count("demand_mw", f"lag_{lag}h").alias("pairs"),
            correlation("demand_mw", f"lag_{lag}h").alias("correlation"),
        )
        for lag in lags_hours
    ]
    stats_df = (
        add_demand_lags(actuals_df, lags_hours)
        .groupBy("location_id")
        .agg(array(*lag_stats).alias("lags"))
    )
    return stats_df.select("location_id", inline("lags"))


def backtest_seasonal_naive(
    actuals_df: DataFrame, lags_hours: Sequence[int]
) -> DataFrame:
    """Compute the MAPE of each seasonal naive forecast and the TSO benchmark per location and UTC day."""
    return (
        add_demand_lags(actuals_df.filter(col("demand_mw").isNotNull()), lags_hours)
        .groupBy("location_id", utc_date("ts").alias("utc_date"))
        .agg(
            count("*").alias("hours"),
            *(
                mape(f"lag_{lag}h", "demand_mw").alias(f"mape_{lag}h")
                for lag in lags_hours
            ),
            mape("tso_forecast_mw", "demand_mw").alias("tso_mape"),
        )
    )


def join_demand_with_temperature(
    actuals_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Inner join demand with regional temperature, keeping the hours where both are non-null."""
    keys = ["location_id", "ts"]
    return (
        actuals_df.select(*keys, "demand_mw")
        .dropna()
        .join(hint_shuffle_join(weather_df.select(*keys, "temp_c").dropna()), keys)
    )


def compute_temperature_response(
    actuals_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Summarize demand per location and one-degree temperature bin to show heating and cooling effects."""
    return (
        join_demand_with_temperature(actuals_df, weather_df)
        .groupBy("location_id", floor(F.round("temp_c", 6)).alias("temp_bin"))
        .agg(
            count("*").alias("hours"),
            avg("demand_mw").alias("mean_mw"),
            F.min("demand_mw").alias("min_mw"),
            F.max("demand_mw").alias("max_mw"),
        )
    )
