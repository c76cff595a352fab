"""Build the silver and feature tables, and refresh them incrementally from bronze."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from morrowatt.functions.times import (
    DAY,
    HOURS_PER_DAY,
    day_start,
    hours,
    last_hour,
    floor_to_hourly_step,
)
from morrowatt.operators.calendar import locales
from morrowatt.operators.features import KEY, Features, build_features_for_spans
from morrowatt.operators.joins import filter_locations, bloom_prefilter
from morrowatt.operators.revisions import changed_rows, describe_changes
from morrowatt.operators.timegrid import (
    split_grids_into_spans,
    build_hourly_grids,
    merge_spans,
)
from morrowatt.plans.ingest import DEMAND_FEED, FEEDS, Feed
from morrowatt.plans.ledger import current_ledger, is_stale, record_built
from morrowatt.session import run_concurrently, materialize
from morrowatt.settings import DEFAULTS, FeatureSettings, Settings
from morrowatt.sources import tables
from morrowatt.sources.warehouse import Warehouse, collect_distinct_days

# Floating-point means vary slightly with summation order, which should not trigger a rewrite of that day.
_FLOAT_TOLERANCE = 1e-10


def read_features(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    first_day: date | None = None,
    last_day: date | None = None,
) -> Features:
    """Read the stored features for lookups. Keys whose feature row is outside the date range have no match."""
    features_df = warehouse.read(
        tables.feature_table(settings.features), first_day, last_day
    )
    return Features(
        features_df.drop("first_written"), warehouse.read(tables.FEATURE_GRIDS)
    )


def rebuild_silver(
    warehouse: Warehouse, feed: Feed, only: DataFrame | None = None
) -> None:
    """Rebuild a feed's silver table from its full bronze history, optionally just for the locations in ``only``."""
    silver_df = feed.silver.conform(
        filter_locations(feed.clean(feed.read_bronze(warehouse)), only)
    )
    if only is None:
        warehouse.overwrite(feed.silver, silver_df)
    else:
        warehouse.rewrite(
            feed.silver,
            lambda df: df.join(only, "location_id", "left_anti").unionByName(silver_df),
        )


def create_features(
    warehouse: Warehouse,
    today: date,
    settings: Settings = DEFAULTS,
    only: DataFrame | None = None,
) -> None:
    """Rebuild silver and overwrite the feature table with every hour through the end of tomorrow."""
    ledger = current_ledger(warehouse)
    run_concurrently(
        warehouse.spark,
        [partial(rebuild_silver, warehouse, feed, only) for feed in FEEDS],
    )
    grids = _build_target_grids(
        warehouse,
        filter_locations(ledger, only),
        today,
        _get_next_refresh_number(warehouse),
        settings.features,
    )
    inputs = map(
        warehouse.read, (tables.SILVER_DEMAND, tables.SILVER_WEATHER, tables.HOLIDAYS)
    )
    features_df = build_features_for_spans(
        split_grids_into_spans(grids), *inputs, settings.features
    )
    warehouse.overwrite(
        tables.feature_table(settings.features),
        features_df.withColumn("first_written", lit(today)),
    )
    warehouse.overwrite(tables.FEATURE_GRIDS, grids)
    record_built(warehouse, ledger, only)


def refresh_features(
    warehouse: Warehouse,
    today: date,
    settings: Settings = DEFAULTS,
    only: DataFrame | None = None,
) -> None:
    """Incrementally refresh silver, and the features through the end of tomorrow, to match a full rebuild.

    Silver is recomputed only for location-days whose bronze data changed, regardless of age. Features are computed for
    the hours that depend on those days, new hours, and all hours of a location whose start, locale, holidays or
    settings changed.

    Build state is recorded last, so an interrupted refresh retries the same work under the same ``refresh_no``. If
    ``only`` is given, all other locations are left untouched and their changes are deferred to a later refresh.
    """
    table = tables.feature_table(settings.features)
    feature_settings = settings.features
    warehouse.recover(table)
    if not warehouse.exists(table):
        create_features(warehouse, today, settings, only)
        return
    ledger = current_ledger(warehouse)
    refresh_no = _get_next_refresh_number(warehouse)
    stale = materialize(filter_locations(ledger.filter(is_stale()), only))
    grids = materialize(
        _build_target_grids(
            warehouse,
            filter_locations(ledger, only),
            today,
            refresh_no,
            feature_settings,
        )
    )
    spans, *_ = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(
                _find_stale_spans(
                    grids, warehouse.read(tables.FEATURE_GRIDS), stale, feature_settings
                )
            ),
            *(partial(_refresh_silver, warehouse, feed, stale) for feed in FEEDS),
        ],
    )
    [demand] = _read_spans(
        warehouse, spans, feature_settings.lookback_hours, tables.SILVER_DEMAND
    )
    weather, stored = _read_spans(warehouse, spans, 0, tables.SILVER_WEATHER, table)
    recomputed = build_features_for_spans(
        spans, demand, weather, warehouse.read(tables.HOLIDAYS), feature_settings
    )
    changed = materialize(
        changed_rows(recomputed, stored, feature_settings.columns, _FLOAT_TOLERANCE)
    )

    _record_changes(
        warehouse,
        describe_changes(changed, feature_settings.columns),
        today,
        refresh_no,
        feature_settings,
    )
    updates = changed.withColumn(
        "first_written", coalesce("before.first_written", lit(today))
    )
    warehouse.upsert(table, updates, days=collect_distinct_days(changed, "ts"))
    warehouse.rewrite(tables.FEATURE_GRIDS, partial(_merge_grids, grids))
    record_built(warehouse, ledger, only)


def _get_next_refresh_number(warehouse: Warehouse) -> int:
    return (
        warehouse.read(tables.FEATURE_GRIDS).agg(F.max("refresh_no")).first()[0] or 0
    ) + 1


def _build_target_grids(
    warehouse: Warehouse,
    ledger: DataFrame,
    today: date,
    refresh_no: int,
    settings: FeatureSettings,
) -> DataFrame:
    """Build each location's target grid with its locale and ``basis``, a hash of settings, time zone and holidays."""
    starts = ledger.filter(col("feed") == DEMAND_FEED.name).select(
        "location_id", col("first_ts").alias("ts")
    )
    holidays = warehouse.read(tables.HOLIDAYS).groupBy("country_code")
    calendar_hashes = holidays.agg(
        xxhash64(sort_array(collect_set("holiday_date"))).alias("calendar")
    )
    return (
        build_hourly_grids(starts, last_hour(today + DAY))
        .join(locales(warehouse.read(tables.LOCATIONS)), "location_id", "left")
        .join(calendar_hashes, "country_code", "left")
        .withColumns(
            {
                "basis": xxhash64(lit(repr(settings)), "time_zone", "calendar"),
                "refresh_no": lit(refresh_no),
            }
        )
        .drop("calendar")
    )


def _refresh_silver(warehouse: Warehouse, feed: Feed, stale: DataFrame) -> None:
    stale_keys = stale.filter(col("feed") == feed.name).select(
        "location_id", "utc_date"
    )
    days = collect_distinct_days(stale_keys, "utc_date")

    def join_stale_keys(df: DataFrame, how: str) -> DataFrame:
        return df.withColumn("utc_date", col("ts").cast("date")).join(
            stale_keys, stale_keys.columns, how
        )

    updates = join_stale_keys(
        feed.clean(
            _prefilter_location_days(feed.read_bronze(warehouse, days), stale_keys)
        ),
        "left_semi",
    )
    warehouse.rewrite(
        feed.silver,
        lambda df: join_stale_keys(df, "left_anti").unionByName(updates),
        days,
        stale_keys,
    )


def _find_stale_spans(
    grids: DataFrame,
    stored_grids: DataFrame,
    stale: DataFrame,
    settings: FeatureSettings,
) -> DataFrame:
    first_ts = col("first_ts")
    last_ts = col("last_ts")
    midnight = day_start(col("utc_date"))

    def build_spans(df: DataFrame, start: Column, end: Column) -> DataFrame:
        start = coalesce(floor_to_hourly_step(first_ts, start), first_ts)
        end = floor_to_hourly_step(first_ts, least(end, last_ts))
        return df.filter(start <= end).select(
            "location_id", start.alias("span_start"), end.alias("span_end")
        )

    join_keys = ["location_id", "first_ts", "basis"]
    progress = grids.join(
        stored_grids.select(*join_keys, col("last_ts").alias("built_until")),
        join_keys,
        "left",
    )
    is_demand = (col("feed") == DEMAND_FEED.name).cast("int")
    revised_spans = build_spans(
        stale.select("feed", "location_id", "utc_date").join(grids, "location_id"),
        midnight + hours(is_demand * settings.min_lag_hours),
        midnight + hours(is_demand * settings.lookback_hours + HOURS_PER_DAY),
    )
    return merge_spans(
        build_spans(progress, col("built_until") + hours(1), last_ts).union(
            revised_spans
        )
    ).join(grids, "location_id")


def _read_spans(
    warehouse: Warehouse, spans: DataFrame, lookback_hours: int, *sources: tables.Table
) -> list[DataFrame]:
    span_days = sequence(
        (col("span_start") - hours(lookback_hours)).cast("date"),
        col("span_end").cast("date"),
    )
    location_days = spans.select("location_id", explode(span_days).alias("utc_date"))
    days = collect_distinct_days(location_days, "utc_date")
    return [
        _prefilter_location_days(warehouse.read_days(table, days), location_days)
        for table in sources
    ]


def _prefilter_location_days(df: DataFrame, location_days: DataFrame) -> DataFrame:
    """Prefilter rows by location and day with a Bloom filter.

    A single late record causes its whole day to be read; prefiltering avoids shuffling the other locations' rows.
    """
    return bloom_prefilter(
        df.withColumn("utc_date", col("ts").cast("date")), location_days
    ).drop("utc_date")


def _record_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    today: date,
    refresh_no: int,
    settings: FeatureSettings,
) -> None:
    """Upsert feature changes into the change log.

    A retry replaces only records from earlier attempts at the same refresh, even if they ran on a different day.
    """
    table = tables.feature_change_table(settings)
    attempt_days = collect_distinct_days(
        warehouse.read(table).filter(col("refresh_no") == refresh_no), "refreshed_on"
    )
    change_records = changes.withColumns(
        {"refreshed_on": lit(today), "refresh_no": lit(refresh_no)}
    )
    warehouse.upsert(table, change_records, days=sorted({*attempt_days, today}))


def _merge_grids(grids: DataFrame, stored_grids: DataFrame) -> DataFrame:
    """Merge ``grids`` into the stored grids.

    Superseded grids are retained with a null ``basis``. Their feature rows remain but are no longer refreshed.
    """
    retained = stored_grids.join(grids, list(tables.FEATURE_GRIDS.key), "left_anti")
    retained = retained.join(
        grids.select("location_id", lit(True).alias("moved")), "location_id", "left"
    )
    retained = retained.withColumn(
        "basis", when(col("moved").isNull(), col("basis"))
    ).drop("moved")
    return retained.unionByName(tables.FEATURE_GRIDS.conform(grids))
