"""Leakage-safe model inputs: lagged and rolling demand, weather and calendar, one row per location and hour.

Lags are row-based, so readings are first aligned to a dense hourly spine. The spine is split into spans, each padded
with the longest lookback, and windows are partitioned by span so that no task holds a location's full history.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from morrowatt.functions.times import (
    HOUR,
    HOURS_PER_DAY,
    hour_number,
    hours,
    floor_to_hourly_step,
    timestamp,
    utc_date,
)
from morrowatt.operators.calendar import locales, add_calendar_features
from morrowatt.operators.joins import (
    prefilter_by_day,
    prefilter_by_hour,
    salted_join,
    hint_shuffle_join,
)
from morrowatt.operators.timegrid import (
    SPAN_HOURS,
    split_spans_by_block,
    first_step_in_block,
    split_grids_into_spans,
    build_hourly_grids,
    build_hourly_spine,
)
from morrowatt.settings import FeatureSettings

KEY = ["location_id", "ts"]


class Features(NamedTuple):
    """Feature ``rows`` and the dense hourly ``grids`` they align to, each from ``first_ts`` to ``last_ts``.

    A location has a second grid only if a late-arriving reading shifted its start to another minute of the hour.
    Unmaterialized rows come with ``build_near``, a cheaper alternative to applying ``prefilter_by_hour`` to them.
    """

    rows: DataFrame
    grids: DataFrame
    build_near: Callable[[DataFrame], DataFrame] | None = None

    def near(self, keys: DataFrame) -> DataFrame:
        """Return all rows matching ``keys`` on ``location_id`` and ``ts``, possibly with false positives."""
        return (
            self.build_near(keys)
            if self.build_near
            else prefilter_by_hour(self.rows, keys)
        )


def build_features(
    demand: DataFrame,
    weather: DataFrame,
    locations: DataFrame,
    holidays: DataFrame,
    through: datetime,
    settings: FeatureSettings,
    since: datetime | None = None,
) -> Features:
    """Build all features from silver demand and weather, from each location's earliest reading through ``through``.

    With ``since``, build only the rows in effect from that time on, using only the readings that can affect them.
    """
    grids = build_hourly_grids(demand, through)
    grids_with_locale = grids.join(locales(locations), "location_id", "left")

    def finalize_features(df: DataFrame) -> DataFrame:
        return add_calendar_features(
            df, holidays, "ts", settings.default_time_zone
        ).select(*KEY, *settings.columns)

    def build_for_keys(keys: DataFrame) -> DataFrame:
        block_bounds = _get_block_bounds(keys)
        spans = _clip_spans(
            split_grids_into_spans(grids_with_locale, since), block_bounds
        )
        lookback_demand = prefilter_by_day(
            demand, _get_lookback_days(block_bounds, settings.lookback_hours)
        )
        # Each row needs only the same hour's weather, and Spark pushes the weather prefilter below the shuffles.
        return prefilter_by_hour(
            finalize_features(
                _build_demand_weather_features_for_spans(
                    spans, lookback_demand, prefilter_by_hour(weather, keys), settings
                )
            ),
            keys,
        )

    return Features(
        finalize_features(
            build_features_for_grids(
                grids_with_locale, demand, weather, settings, since
            )
        ),
        grids,
        build_for_keys,
    )


def _get_block_bounds(keys: DataFrame) -> DataFrame:
    """Return the first and last requested hour per location and ``block`` of ``SPAN_HOURS`` hours."""
    blocks = keys.groupBy(
        "location_id", floor(hour_number(col("ts")) / SPAN_HOURS).alias("block")
    )
    return blocks.agg(
        F.min("ts").alias("first_wanted"), F.max("ts").alias("last_wanted")
    )


def _clip_spans(spans: DataFrame, block_bounds: DataFrame) -> DataFrame:
    """Clip each span to the requested range of its block, preserving the span's hourly alignment."""
    start = col("span_start")
    clipped_bounds = {
        "span_start": coalesce(floor_to_hourly_step(start, col("first_wanted")), start),
        "span_end": least("span_end", "last_wanted"),
    }
    clipped = spans.join(block_bounds, ["location_id", "block"]).withColumns(
        clipped_bounds
    )
    return clipped.filter(start <= col("span_end")).select(spans.columns)


def _get_lookback_days(block_bounds: DataFrame, lookback_hours: int) -> DataFrame:
    days = sequence(
        (col("first_wanted") - hours(lookback_hours + 1)).cast("date"),
        utc_date("last_wanted"),
    )
    return block_bounds.select("location_id", explode(days).alias("ts"))


def build_features_for_spans(
    spans: DataFrame,
    demand: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    settings: FeatureSettings,
) -> DataFrame:
    """Build all features for each hour of ``spans``, which must not overlap and must include the locale columns."""
    features_df = _build_demand_weather_features_for_spans(
        spans, demand, weather, settings
    )
    return add_calendar_features(
        features_df, holidays, "ts", settings.default_time_zone
    ).select(*KEY, *settings.columns)


def build_demand_weather_features(
    demand: DataFrame, weather: DataFrame, through: datetime, settings: FeatureSettings
) -> DataFrame:
    """Build demand and same-hour weather features, without calendar features."""
    features_df = build_features_for_grids(
        build_hourly_grids(demand, through), demand, weather, settings
    )
    return features_df.select(*KEY, *settings.measured_columns)


def build_demand_features(
    demand: DataFrame, through: datetime, settings: FeatureSettings
) -> DataFrame:
    """Build demand lags and rolling means. Off-grid readings are ignored, and gaps are never imputed."""
    return build_demand_features_for_spans(
        split_grids_into_spans(build_hourly_grids(demand, through)), demand, settings
    )


def build_demand_features_for_spans(
    spans: DataFrame, demand: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Build lags and rolling means for each hour of ``spans``, which must not overlap within a location."""
    return compute_window_features(
        densify(spans, demand, settings.lookback_hours), settings
    ).select(*KEY, *settings.demand_columns)


def densify(spans: DataFrame, demand: DataFrame, lookback_hours: int = 0) -> DataFrame:
    """Return one row per hour of each span and its lookback, with null ``demand_mw`` for missing readings."""
    return build_hourly_spine(spans, lookback_hours).join(
        hint_shuffle_join(demand.select(*KEY, "demand_mw")), KEY, "left"
    )


def build_features_for_grids(
    grids: DataFrame,
    demand: DataFrame,
    weather: DataFrame,
    settings: FeatureSettings,
    since: datetime | None = None,
) -> DataFrame:
    """Build demand and weather features for every grid hour, or only for those in effect from ``since`` on."""
    if since is not None:
        demand = demand.filter(
            col("ts") > timestamp(since - (settings.lookback_hours + 1) * HOUR)
        )
        weather = weather.filter(col("ts") > timestamp(since - HOUR))
    return _build_demand_weather_features_for_spans(
        split_grids_into_spans(grids, since), demand, weather, settings
    )


def _build_demand_weather_features_for_spans(
    spans: DataFrame, demand: DataFrame, weather: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Union the spine, demand and weather, then compute window features after one shuffle by location and block."""
    hour = hour_number(col("ts"))
    lookback_hours = settings.lookback_hours
    current_block = floor(hour / SPAN_HOURS)
    last_block = floor((hour + lookback_hours) / SPAN_HOURS)
    input_dfs = [
        build_hourly_spine(split_spans_by_block(spans), lookback_hours),
        demand.select(
            *KEY,
            "demand_mw",
            explode(sequence(current_block, last_block)).alias("block"),
        ),
        weather.select(*KEY, *settings.weather_columns, current_block.alias("block")),
    ]
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), input_dfs
    )
    # Off-grid readings get a different partition key, so they cannot skew a span's window partition.
    keyed_df = unioned_df.select(
        first_step_in_block(col("ts"), col("block")).alias("block_start"), "*"
    )
    hour_window = Window.partitionBy("location_id", "block_start", "ts")
    dense_df = keyed_df.repartition("location_id", "block_start").withColumns(
        {
            name: F.max(name).over(hour_window)
            for name in ("demand_mw", *settings.weather_columns)
        }
    )
    return compute_window_features(
        dense_df.filter(col("span_start").isNotNull()), settings, "block_start"
    )


def compute_window_features(
    dense_df: DataFrame, settings: FeatureSettings, *extra_partition_cols: str
) -> DataFrame:
    """Compute lags and rolling means of dense ``demand_mw`` per location and ``span_start``, then drop lookback rows.

    Spark recomputes a sliding frame for every row, so only a one-day frame slides and longer windows sum its lagged
    daily totals. This takes a fifth of the work for a week and avoids the floating-point cancellation of running sums.
    """
    span_window = Window.partitionBy(
        "location_id", *extra_partition_cols, "span_start"
    ).orderBy("ts")
    aggregates = {
        "day_sum": F.sum(coalesce("demand_mw", lit(0.0))),
        "day_count": F.count("demand_mw"),
    }
    day_window = span_window.rowsBetween(1 - HOURS_PER_DAY, 0)

    def rolling_total(agg_name: str, window_hours: int) -> Column:
        min_lag = settings.min_lag_hours
        max_lag = settings.min_lag_hours + window_hours - 1
        remainder_lag = min_lag + window_hours - window_hours % HOURS_PER_DAY
        subtotals = [
            F.lag(agg_name, lag, 0).over(span_window)
            for lag in range(min_lag, remainder_lag, HOURS_PER_DAY)
        ]
        if remainder_lag <= max_lag:
            subtotals.append(
                coalesce(
                    aggregates[agg_name].over(
                        span_window.rowsBetween(-max_lag, -remainder_lag)
                    ),
                    lit(0),
                )
            )
        return reduce(add, subtotals)

    feature_cols = {
        name: F.lag("demand_mw", lag).over(span_window)
        for name, lag in settings.lags.items()
    }
    for name, window_hours in settings.rolling_means.items():
        count = rolling_total("day_count", window_hours)
        mean = try_divide(rolling_total("day_sum", window_hours), count)
        feature_cols[name] = when(count >= settings.min_values(window_hours), mean)
    return (
        dense_df.withColumns(
            {name: agg_expr.over(day_window) for name, agg_expr in aggregates.items()}
        )
        .withColumns(feature_cols)
        .filter(col("ts") >= col("span_start"))
    )


def add_feature_timestamp(
    keys: DataFrame, grids: DataFrame, spread_by: str = "ts"
) -> DataFrame:
    """Add ``feature_ts``: the timestamp of the location's latest feature row at or before the key's ``ts``.

    The timestamp is computed from the grid bounds, which avoids sorting the keys together with the feature rows.
    """
    location_grids = grids.groupBy("location_id").agg(
        collect_list(struct("first_ts", "last_ts")).alias("grids")
    )
    candidates = transform(
        "grids",
        lambda grid: floor_to_hourly_step(
            grid["first_ts"], least("ts", grid["last_ts"])
        ),
    )
    feature_ts = when(col("ts").isNotNull(), array_max(candidates))
    return (
        salted_join(keys, location_grids, spread_by)
        .withColumn("feature_ts", feature_ts)
        .drop("grids")
    )


def join_features(
    keys: DataFrame, features: Features, sparse: bool = False
) -> DataFrame:
    """Left join features to ``keys`` on ``location_id`` and ``feature_ts``.

    Set ``sparse`` when the keys match a small fraction of the feature rows, to prefilter them before the shuffle.
    """
    features_df = (
        features.near(keys.select("location_id", col("feature_ts").alias("ts")))
        if sparse
        else features.rows
    )
    return keys.join(
        hint_shuffle_join(features_df.withColumnRenamed("ts", "feature_ts")),
        ["location_id", "feature_ts"],
        "left",
    )


def lookup_features(
    keys: DataFrame, features: Features, spread_by: str = "ts", sparse: bool = False
) -> DataFrame:
    """Join each key to the latest feature row as of its ``ts``, regardless of age. Features are null if none exists."""
    return join_features(
        add_feature_timestamp(keys, features.grids, spread_by), features, sparse
    )
