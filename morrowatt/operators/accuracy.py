"""Forecast accuracy metrics and retraining signals computed from the inference log.

The log is not deduplicated, so every row counts. Window functions run only over daily aggregates, which have one row
per location and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from morrowatt.functions.metrics import (
    is_degraded,
    mae,
    mape,
    mse,
    pair_count,
    percentage_error,
    r_squared,
)
from morrowatt.functions.parsing import version_number
from morrowatt.functions.times import window_start
from morrowatt.operators.calendar import locales, add_calendar_features
from morrowatt.operators.inference_log import DAY_KEY
from morrowatt.operators.joins import salted_join
from morrowatt.operators.quantiles import exact_quantiles
from morrowatt.operators.registry import VERSION_KEY, get_baseline_errors
from morrowatt.settings import MonitoringSettings

# Scoring-time windows used to profile the log, mapped to their duration in minutes.
GRANULARITIES = {"5 minutes": 5, "1 day": 1440}
WINDOW_KEY = ["granularity", "window_start"]

ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_ERROR_SKETCH_ACCURACY = 2000


def model_and_benchmark_mape() -> list[Column]:
    """Return MAPE aggregate expressions for the model and the TSO benchmark, each over its own valid rows."""
    return [
        mape("predicted_mw", "actual_mw").alias("mape"),
        mape("tso_forecast_mw", "actual_mw").alias("tso_mape"),
    ]


def daily_metrics(log_df: DataFrame) -> DataFrame:
    """Compute model and TSO MAPE, row count and the last hour's model version per location and forecast day."""
    sort_key = struct("target_hour", version_number(col("model_version")))
    return log_df.groupBy(DAY_KEY).agg(
        *model_and_benchmark_mape(),
        count("*").alias("hours"),
        max_by("model_version", sort_key).alias("model_version"),
    )


def error_sums(log_df: DataFrame) -> DataFrame:
    """Compute partial aggregates of ``daily_metrics`` for each scoring date and batch."""
    forecasts = {"error": "predicted_mw", "tso_error": "tso_forecast_mw"}
    return log_df.groupBy(
        col("scored_at").cast("date").alias("scored_on"),
        "batch",
        *DAY_KEY,
        "model_version",
    ).agg(
        count("*").alias("hours"),
        F.max("target_hour").alias("last_hour"),
        *(
            F.sum(percentage_error(column, "actual_mw")).alias(f"{name}_sum")
            for name, column in forecasts.items()
        ),
        *(
            count(percentage_error(column, "actual_mw")).alias(f"{name}_count")
            for name, column in forecasts.items()
        ),
    )


def daily_metrics_from_sums(sums_df: DataFrame) -> DataFrame:
    sort_key = struct("last_hour", version_number(col("model_version")))
    return sums_df.groupBy(DAY_KEY).agg(
        try_divide(F.sum("error_sum"), F.sum("error_count")).alias("mape"),
        try_divide(F.sum("tso_error_sum"), F.sum("tso_error_count")).alias("tso_mape"),
        F.sum("hours").alias("hours"),
        max_by("model_version", sort_key).alias("model_version"),
    )


def retrain_signal(
    locations_df: DataFrame,
    daily_df: DataFrame,
    champions_df: DataFrame,
    settings: MonitoringSettings,
) -> DataFrame:
    """Flag whether each given location's latest scored days were all degraded relative to its champion's baseline.

    Requiring several consecutive days prevents a single storm or holiday from triggering a retrain.
    """
    recency_window = Window.partitionBy("location_id").orderBy(desc("forecast_date"))
    recent_df = (
        daily_df.filter(col("mape").isNotNull())
        .withColumn("age", row_number().over(recency_window))
        .filter(col("age") <= settings.consecutive_days)
        .groupBy("location_id")
        .agg(
            count("*").cast("int").alias("recent_days"),
            F.min("mape").alias("lowest_mape"),
            min_by("mape", "age").alias("latest_mape"),
        )
    )
    all_degraded = is_degraded(
        col("lowest_mape"), col("baseline_mape"), settings.degradation_ratio
    )
    return (
        locations_df.select("location_id")
        .join(recent_df, "location_id", "left")
        .join(
            champions_df.select("location_id", "baseline_mape"), "location_id", "left"
        )
        .fillna({"recent_days": 0})
        .withColumn(
            "needs_retrain",
            (col("recent_days") == settings.consecutive_days) & all_degraded,
        )
    )


def degradation_streaks(
    daily_df: DataFrame, champions_df: DataFrame, settings: MonitoringSettings
) -> DataFrame:
    """Count consecutive degraded days ending at the latest scored day per location, ignoring unscored days."""
    is_scored = col("mape").isNotNull()
    degraded = is_degraded(
        col("mape"), col("baseline_mape"), settings.degradation_ratio
    )
    recency_window = Window.partitionBy("location_id").orderBy(desc("forecast_date"))
    return (
        daily_df.join(
            champions_df.select("location_id", "baseline_mape"), "location_id", "left"
        )
        .withColumn("unbroken", bool_and(degraded | ~is_scored).over(recency_window))
        .groupBy("location_id")
        .agg(
            F.max(when(is_scored, col("forecast_date"))).alias("latest_date"),
            F.max("baseline_mape").alias("baseline_mape"),
            count_if(degraded & col("unbroken")).cast("int").alias("streak"),
        )
        .withColumn("needs_retrain", col("streak") >= settings.consecutive_days)
    )


def degradation_episodes(
    daily_df: DataFrame, versions_df: DataFrame, settings: MonitoringSettings
) -> DataFrame:
    """Find all runs of degraded days long enough to trigger retraining.

    Each day is compared with the baseline of the model version that served it.
    """
    date_window = Window.partitionBy("location_id").orderBy("forecast_date")
    degraded = is_degraded(
        col("mape"), col("baseline_mape"), settings.degradation_ratio
    )
    episode_cols = {
        "good_days_before": count_if(~degraded).over(date_window),
        "due_if_first": lead("forecast_date", settings.consecutive_days - 1).over(
            date_window
        ),
        "is_latest": lead("forecast_date").over(date_window).isNull(),
    }
    return (
        daily_df.filter(col("mape").isNotNull())
        .join(get_baseline_errors(versions_df), VERSION_KEY, "left")
        .withColumns(episode_cols)
        .filter(degraded)
        .groupBy("location_id", "good_days_before")
        .agg(
            F.min("forecast_date").alias("first_date"),
            F.min("due_if_first").alias("trigger_date"),
            F.max("forecast_date").alias("last_date"),
            count("*").alias("bad_days"),
            F.max("mape").alias("worst_mape"),
            bool_or("is_latest").alias("ongoing"),
        )
        .filter(col("bad_days") >= settings.consecutive_days)
        .drop("good_days_before")
    )


def with_scoring_windows(log_df: DataFrame) -> DataFrame:
    """Explode each row into one row per granularity, adding the start of the window containing ``scored_at``."""
    windows = [
        struct(
            lit(name).alias("granularity"),
            window_start(col("scored_at"), minutes).alias("window_start"),
        )
        for name, minutes in GRANULARITIES.items()
    ]
    return log_df.select("*", inline(array(*windows)))


def regression_profile(log_df: DataFrame) -> DataFrame:
    """Compute regression metrics per location, model version and scoring-time window."""
    metric_cols = ("predicted_mw", "actual_mw")
    return (
        with_scoring_windows(log_df)
        .groupBy(*VERSION_KEY, *WINDOW_KEY)
        .agg(
            count("*").alias("row_count"),
            pair_count(*metric_cols).alias("pairs"),
            mae(*metric_cols).alias("mae"),
            mse(*metric_cols).alias("mse"),
            sqrt(mse(*metric_cols)).alias("rmse"),
            r_squared(*metric_cols).alias("r2"),
            mape(*metric_cols).alias("mape"),
        )
    )


def pooled_accuracy(log_df: DataFrame) -> DataFrame:
    """Compute accuracy across all locations per scoring-time window. Supports streaming DataFrames."""
    metric_cols = ("predicted_mw", "actual_mw")
    return (
        with_scoring_windows(log_df)
        .groupBy(WINDOW_KEY)
        .agg(
            count("*").alias("row_count"),
            mae(*metric_cols).alias("mae"),
            sqrt(mse(*metric_cols)).alias("rmse"),
            *model_and_benchmark_mape(),
        )
    )


def model_vs_benchmark(log_df: DataFrame) -> DataFrame:
    """Compare each served model version's MAPE with the TSO benchmark and count the days it had the lower error."""
    forecasts = {"mape": "predicted_mw", "tso_mape": "tso_forecast_mw"}
    daily_df = log_df.groupBy(*VERSION_KEY, "forecast_date").agg(
        *model_and_benchmark_mape(),
        *(
            count(percentage_error(column, "actual_mw")).alias(f"{name}_rows")
            for name, column in forecasts.items()
        ),
    )
    pooled = {
        name: try_divide(F.sum(col(name) * col(f"{name}_rows")), F.sum(f"{name}_rows"))
        for name in forecasts
    }
    overall_df = daily_df.groupBy(VERSION_KEY).agg(
        F.min("forecast_date").alias("first_date"),
        F.max("forecast_date").alias("last_date"),
        count("*").alias("days_served"),
        count_if(col("mape") < col("tso_mape")).alias("days_won"),
        *(error.alias(name) for name, error in pooled.items()),
    )
    return overall_df.withColumn("skill", 1 - try_divide("mape", "tso_mape"))


def error_by_calendar(
    log_df: DataFrame, locations_df: DataFrame, holidays_df: DataFrame, default_tz: str
) -> DataFrame:
    """Compute MAPE and bias per location, sliced by local hour, day of week and holiday flag."""
    localized_df = salted_join(log_df, locales(locations_df), "target_hour")
    return (
        add_calendar_features(localized_df, holidays_df, "target_hour", default_tz)
        .unpivot(
            ["location_id", "predicted_mw", "actual_mw", "tso_forecast_mw"],
            ["hour_of_day", "day_of_week", "is_holiday"],
            "slice_name",
            "slice_value",
        )
        .groupBy("location_id", "slice_name", "slice_value")
        .agg(
            count("*").alias("hours"),
            *model_and_benchmark_mape(),
            avg(col("predicted_mw") - col("actual_mw")).alias("bias_mw"),
        )
    )


def peak_accuracy(log_df: DataFrame) -> DataFrame:
    """Compare the magnitude and timing of predicted and actual peak demand per location and day."""
    series = ("predicted", "actual")
    hourly_df = (
        log_df.dropna(subset=[f"{name}_mw" for name in series])
        .groupBy(*DAY_KEY, "target_hour")
        .agg(*(F.max(f"{name}_mw").alias(name) for name in series))
    )
    peaks_df = hourly_df.groupBy(DAY_KEY).agg(
        count("*").alias("hours"),
        *(F.max(name).alias(f"{name}_peak_mw") for name in series),
        *(
            min_by("target_hour", struct(-col(name), "target_hour")).alias(
                f"{name}_peak_hour"
            )
            for name in series
        ),
    )
    peak_error = col("predicted_peak_mw") - col("actual_peak_mw")
    return peaks_df.withColumn(
        "peak_error_pct", try_divide(100 * peak_error, F.abs("actual_peak_mw"))
    )


def with_intervals(
    forecasts_df: DataFrame, log_df: DataFrame, coverage: float
) -> DataFrame:
    """Add an empirical prediction interval with the given ``coverage`` to each forecast.

    The bounds scale the prediction by the central quantile range of its location's logged actual-to-predicted ratios.
    They are null for locations with no logged history.
    """
    valid_df = log_df.filter((col("predicted_mw") > 0) & (col("actual_mw") > 0))
    ratios_df = valid_df.withColumn("ratio", try_divide("actual_mw", "predicted_mw"))
    bounds = {"low_mw": (1 - coverage) / 2, "high_mw": (1 + coverage) / 2}
    joined_df = salted_join(
        forecasts_df, exact_quantiles(ratios_df, "ratio", bounds), "target_hour"
    )
    return joined_df.withColumns(
        {bound: col(bound) * col("predicted_mw") for bound in bounds}
    )


def approx_error_quantiles(log_df: DataFrame) -> DataFrame:
    """Estimate daily quantiles of the hourly percentage error across all locations using mergeable sketches."""
    errors_df = log_df.select(
        "forecast_date",
        percentage_error("predicted_mw", "actual_mw").alias("model"),
        percentage_error("tso_forecast_mw", "actual_mw").alias("tso"),
    ).unpivot("forecast_date", ["model", "tso"], "forecaster", "error")
    summary_df = errors_df.groupBy("forecast_date", "forecaster").agg(
        count("error").alias("value_count"),
        percentile_approx(
            "error", list(ERROR_QUANTILES.values()), _ERROR_SKETCH_ACCURACY
        ).alias("quantiles"),
    )
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(ERROR_QUANTILES)
    }
    return (
        summary_df.filter(col("value_count") > 0)
        .withColumns(quantile_cols)
        .drop("quantiles")
    )
