"""Recursive multi-day forecasting with a day-ahead model, feeding its predictions back in as demand.

A location's inputs have a fixed size: its demand lookback, plus weather and calendar features for the forecast horizon.
They are collected into one row and scored day by day within a task, so extra days add no shuffles or jobs.
"""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    floor,
    posexplode,
    sort_array,
    struct,
    when,
)

from morrowatt.functions.times import (
    HOUR,
    HOURS_PER_DAY,
    hours,
    last_hour,
    midnight,
    timestamp,
    within_days,
)
from morrowatt.functions.trees import uses_only_features
from morrowatt.models.inference import LookBack, score_recursively
from morrowatt.operators.calendar import locales, add_calendar_features
from morrowatt.operators.features import KEY, densify
from morrowatt.operators.joins import hint_shuffle_join
from morrowatt.operators.registry import VERSION_KEY
from morrowatt.settings import CALENDAR_FEATURES, FeatureSettings


def build_forecast_inputs(
    demand: DataFrame,
    weather: DataFrame,
    locations: DataFrame,
    holidays: DataFrame,
    first_day: date,
    last_day: date,
    settings: FeatureSettings,
) -> DataFrame:
    """Build one input row per location with a reading before ``first_day``. Later demand is ignored.

    ``past`` holds the hourly demand for the lookback before ``start``, and ``ahead`` holds the hourly weather and
    calendar features from ``start`` through ``last_day``.
    """
    start = timestamp(first_day)
    lookback_start = timestamp(midnight(first_day) - settings.lookback_hours * HOUR)
    is_past = col("ts") < start
    past_demand = demand.filter(is_past)
    spans = (
        past_demand.select("location_id")
        .distinct()
        .join(locales(locations), "location_id", "left")
        .withColumns(
            {
                "first_ts": lookback_start,
                "span_start": start,
                "span_end": timestamp(last_hour(last_day)),
            }
        )
    )
    weather = weather.filter(within_days("ts", first_day, last_day)).select(
        *KEY, *settings.weather_columns
    )
    dense_df = densify(
        spans, past_demand.filter(col("ts") >= lookback_start), settings.lookback_hours
    )
    covariates = array(
        *(
            col(name).cast("double")
            for name in (*settings.weather_columns, *CALENDAR_FEATURES)
        )
    )

    def collect_by_time(value: Column, condition: Column) -> Column:
        return sort_array(
            collect_list(when(condition, struct("ts", value.alias("value"))))
        )["value"]

    return (
        add_calendar_features(
            dense_df.join(hint_shuffle_join(weather), KEY, "left"),
            holidays,
            "ts",
            settings.default_time_zone,
        )
        .groupBy("location_id")
        .agg(
            collect_by_time(col("demand_mw"), is_past).alias("past"),
            collect_by_time(covariates, ~is_past).alias("ahead"),
        )
        .withColumn("start", start)
    )


def recursive_forecast(
    forecast_inputs: DataFrame, models: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Predict each hour of the horizon for locations with a model, skipping models that need unavailable features."""
    feature_names = settings.columns
    min_values_by_window = {
        window_hours: settings.min_values(window_hours)
        for window_hours in settings.rolling_windows_hours
    }
    lookback = LookBack(
        settings.min_lag_hours, list(settings.lags.values()), min_values_by_window
    )

    @arrow_udf("array<double>")
    def score(trees: pa.Array, past: pa.Array, ahead: pa.Array) -> pa.Array:
        return score_recursively(trees, past, ahead, feature_names, lookback)

    compatible_models = models.filter(
        uses_only_features(col("trees"), feature_names)
    ).select(*VERSION_KEY, "trees")
    return (
        forecast_inputs.join(hint_shuffle_join(compatible_models), "location_id")
        .select(
            *VERSION_KEY,
            "start",
            posexplode(score("trees", "past", "ahead")).alias("hour", "predicted_mw"),
        )
        .select(
            "location_id",
            (col("start") + hours(col("hour"))).alias("target_hour"),
            (floor(col("hour") / HOURS_PER_DAY) + 1).cast("int").alias("days_ahead"),
            "model_version",
            "predicted_mw",
        )
    )
