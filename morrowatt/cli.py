"""Day-ahead electricity demand forecasting: one command per job, for a scheduler to call.

A command exits with status 1 if it could serve no location at all.
"""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from morrowatt.functions.times import DAY, last_hour
from morrowatt.plans import (
    daily,
    features,
    forecast,
    gate,
    ingest,
    monitor,
    registry,
    setup,
    shared_model,
    training,
)
from morrowatt.plans.reporting import logger, utc_now
from morrowatt.session import (
    session_builder,
    apply_runtime_settings,
    scale_shuffle_partitions,
)
from morrowatt.settings import DEFAULTS, Settings
from morrowatt.sources import tables
from morrowatt.sources.history_files import read_lines
from morrowatt.sources.holidays import SPAIN, spanish_holidays
from morrowatt.sources.warehouse import ENVIRONMENTS, Warehouse
from morrowatt.streaming import feeds, monitoring, serving
from morrowatt.streaming.features import maintain_demand_features
from morrowatt.streaming.runner import run_available_now, read_file_stream

# Input tables for each streaming job, in the same order as the folder arguments.
STREAM_INPUTS = {
    "source-demand": [tables.RAW_DEMAND],
    "silver-demand": [tables.BRONZE_DEMAND],
    "silver-weather": [tables.BRONZE_WEATHER],
    "demand-features": [tables.BRONZE_DEMAND],
    "quality-counters": [tables.BRONZE_DEMAND],
    "requests": [tables.REQUESTS],
    "pairs": [tables.FORECASTS, tables.BRONZE_DEMAND],
    "accuracy": [tables.INFERENCE_LOG],
    "degradation": [tables.INFERENCE_LOG],
}
# Jobs only read these tables, so they can be sourced from a catalog.
CATALOG_INPUTS = [
    tables.LOCATIONS,
    tables.HOLIDAYS,
    tables.SOURCE_DEMAND,
    tables.SOURCE_WEATHER,
]


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    settings = Settings.from_toml(args.settings) if args.settings else DEFAULTS
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = apply_runtime_settings(session_builder().getOrCreate())
    warehouse = Warehouse(
        spark,
        args.root,
        args.env,
        {table: spark.table(name) for table, name in args.table},
    )
    for weather_table in (tables.BRONZE_WEATHER, tables.STREAMED_WEATHER):
        scale_shuffle_partitions(spark, warehouse.path(weather_table))
    succeeded = args.command(warehouse, settings, args)
    if args.schema:
        warehouse.publish_names(args.schema, tables.result_tables(settings.features))
    return int(succeeded is False)


def _run_setup(warehouse: Warehouse, settings: Settings, args: Namespace) -> None:
    """Load the history files and build bronze, silver and features."""
    spark = warehouse.spark
    location_id = args.location_id
    warehouse.create_namespace(args.location_buckets)
    demand = read_lines(spark, tables.RAW_DEMAND, args.demand, location_id)
    weather = read_lines(spark, tables.RAW_WEATHER, args.weather, location_id)
    if location_id is None:
        warehouse.overwrite(tables.LOCATIONS, spark.read.parquet(args.locations))
    else:
        warehouse.overwrite(
            tables.LOCATIONS,
            tables.LOCATIONS.of_rows(spark, [(location_id, None, SPAIN, None)]),
        )
    holidays = (
        spark.read.parquet(args.holidays) if args.holidays else spanish_holidays(spark)
    )
    warehouse.overwrite(tables.HOLIDAYS, holidays)
    setup.run_setup(warehouse, demand, weather, args.start_day, settings)


def _run_backfill(warehouse: Warehouse, settings: Settings, args: Namespace) -> None:
    """Reset bronze to the history before a start day."""
    ingest.backfill_to_cutoff(warehouse, args.start_day)


def _run_load(warehouse: Warehouse, settings: Settings, args: Namespace) -> None:
    """Load the next day into bronze."""
    logger.info("Loaded %s.", ingest.load_next_day(warehouse))


def _run_quality_gate(
    warehouse: Warehouse, settings: Settings, args: Namespace
) -> bool:
    """Check the last days of both bronze feeds."""
    days = (
        settings.quality.daily_window_days
        if args.window_days is None
        else args.window_days
    )
    return True in _count_outcomes(
        gate.run_gate(warehouse, _get_last_released_day(warehouse), days, settings),
        "passed",
    )


def _run_features(warehouse: Warehouse, settings: Settings, args: Namespace) -> bool:
    """Bring silver and features through tomorrow up to date, for the locations that pass the gate."""
    passing_locations = gate.passing_locations(
        warehouse, _get_last_released_day(warehouse), settings
    )
    features.refresh_features(
        warehouse, _get_last_released_day(warehouse), settings, passing_locations
    )
    return not passing_locations.isEmpty()


def _run_train(warehouse: Warehouse, settings: Settings, args: Namespace) -> bool:
    """Tune and register a challenger per location, and promote those that beat their champion."""
    locations = monitor.degraded_locations(warehouse) if args.degraded else None
    results = training.run_training(
        warehouse,
        _get_last_released_day(warehouse),
        utc_now(),
        _build_lineage(args),
        settings,
        locations,
    )
    registry.record_evaluation_history(warehouse)
    status_counts = _count_outcomes(results, "status")
    return not status_counts or training.TRAINED in status_counts


def _run_train_shared(
    warehouse: Warehouse, settings: Settings, args: Namespace
) -> None:
    """Tune and register one model for all locations, and promote it if it beats the shared champion."""
    examples = shared_model.pooled_examples(warehouse, settings)
    version = shared_model.tune_version(
        warehouse, examples, utc_now(), settings, _build_lineage(args)
    )
    promoted = shared_model.promote_if_better(
        warehouse, version, examples, utc_now(), settings
    )
    logger.info("Registered shared version %s; promoted: %s.", version, promoted)


def _run_promote(warehouse: Warehouse, settings: Settings, args: Namespace) -> None:
    """Compare the registered challengers with their champions afresh, and promote the winners."""
    _count_outcomes(
        registry.promote_challengers(warehouse, utc_now(), settings), "promoted"
    )


def _run_set_champion(
    warehouse: Warehouse, settings: Settings, args: Namespace
) -> None:
    """Make a named version champion without a comparison, for instance to roll back."""
    if args.shared:
        shared_model.promote_version(warehouse, args.version, utc_now())
    else:
        registry.promote_version(warehouse, args.location_id, args.version, utc_now())


def _run_forecast(warehouse: Warehouse, settings: Settings, args: Namespace) -> bool:
    """Forecast tomorrow's 24 hours, for the locations that pass the gate."""
    passing_locations = gate.passing_locations(
        warehouse, _get_last_released_day(warehouse), settings
    )
    if args.shared:
        shared_model.forecast_tomorrow(
            warehouse, passing_locations, _get_last_released_day(warehouse), settings
        )
    else:
        forecast.run_forecast(
            warehouse, _get_last_released_day(warehouse), settings, passing_locations
        )
    return not passing_locations.isEmpty()


def _run_reissue(warehouse: Warehouse, settings: Settings, args: Namespace) -> None:
    """Forecast past days again from corrected data."""
    forecast.reissue_forecasts(warehouse, args.first_day, args.last_day, settings)


def _run_monitor(warehouse: Warehouse, settings: Settings, args: Namespace) -> bool:
    """Score past forecasts and publish accuracy and the retrain signal, for the locations that pass the gate."""
    passing_locations = gate.passing_locations(
        warehouse, _get_last_released_day(warehouse), settings
    )
    if args.relog:
        monitor.relog_late_actuals(warehouse, utc_now(), passing_locations)
    monitor.run_monitor(warehouse, utc_now(), settings, passing_locations)
    return bool(
        _count_outcomes(warehouse.read(tables.RETRAIN_SIGNALS), "needs_retrain")
    )


def _run_daily(warehouse: Warehouse, settings: Settings, args: Namespace) -> bool:
    """Load, gate, forecast and monitor one day, then retrain the locations that have degraded."""
    succeeded = daily.OK in _count_outcomes(
        daily.run_daily(warehouse, utc_now(), settings), "status"
    )
    degraded_locations = monitor.degraded_locations(warehouse)
    if succeeded and not degraded_locations.isEmpty():
        results = training.run_training(
            warehouse,
            _get_last_released_day(warehouse),
            utc_now(),
            _build_lineage(args),
            settings,
            degraded_locations,
        )
        _count_outcomes(results, "status")
    return succeeded


def _run_catch_up(warehouse: Warehouse, settings: Settings, args: Namespace) -> None:
    """Make the daily and training runs for a backlog of days."""
    _count_outcomes(
        daily.catch_up(warehouse, args.through, _build_lineage(args), settings),
        "status",
    )


def _run_stream(warehouse: Warehouse, settings: Settings, args: Namespace) -> None:
    """Run a streaming job on the files that land in its input folders."""

    def get_horizon() -> datetime:
        return last_hour(args.through or utc_now().date() + DAY)

    job = {
        "source-demand": feeds.maintain_source_demand,
        "silver-demand": feeds.maintain_silver_demand,
        "silver-weather": feeds.maintain_silver_weather,
        "demand-features": partial(
            maintain_demand_features, horizon=get_horizon, settings=settings
        ),
        "quality-counters": partial(feeds.maintain_quality_counters, settings=settings),
        "requests": partial(serving.serve_requests, settings=settings),
        "pairs": monitoring.maintain_forecast_pairs,
        "accuracy": monitoring.maintain_accuracy_windows,
        "degradation": partial(
            monitoring.maintain_degradation_streaks, settings=settings
        ),
    }[args.job]
    streams = [
        read_file_stream(warehouse.spark, table, folder, args.files_per_batch)
        for table, folder in zip(STREAM_INPUTS[args.job], args.folders, strict=True)
    ]
    if args.every:
        job(*streams, warehouse).trigger(
            processingTime=args.every
        ).start().awaitTermination()
    else:
        run_available_now(job(*streams, warehouse))


def _get_last_released_day(warehouse: Warehouse) -> date:
    return ingest.read_cursor(warehouse).last_released_day


def _build_lineage(args: Namespace) -> training.Lineage:
    return training.Lineage(
        args.git_sha, args.branch, args.job_run_id or f"manual {utc_now().isoformat()}"
    )


def _count_outcomes(results: DataFrame, column: str) -> dict:
    counts = dict(results.groupBy(column).count().collect())
    logger.info("Locations by %s: %s", column, counts)
    return counts


def _parse_catalog_input(text: str) -> tuple[tables.Table, str]:
    input_name, _, catalog_table_name = text.partition("=")
    inputs_by_name = {table.name: table for table in CATALOG_INPUTS}
    if input_name not in inputs_by_name or not catalog_table_name:
        raise argparse.ArgumentTypeError(
            f"expected INPUT=NAME, where INPUT is one of {', '.join(inputs_by_name)}"
        )
    return inputs_by_name[input_name], catalog_table_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="morrowatt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    table_kwargs = {"type": _parse_catalog_input, "metavar": "INPUT=NAME"}

    def add_command(
        name: str, handler: object, with_lineage: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--root", required=True, help="folder that holds the environments"
        )
        subparser.add_argument("--env", required=True, choices=ENVIRONMENTS)
        subparser.add_argument(
            "--settings", help="TOML file that overrides default settings"
        )
        subparser.add_argument(
            "--schema",
            help="[catalog.]schema in which SQL can reach the stored tables afterwards",
        )
        subparser.add_argument(
            "--table",
            action="append",
            default=[],
            help="read an input from the catalog",
            **table_kwargs,
        )
        if with_lineage:
            subparser.add_argument("--git-sha", default="local")
            subparser.add_argument("--branch", default="local")
            subparser.add_argument(
                "--job-run-id",
                help="the scheduler's run; repeat it to resume a stopped training",
            )
        return subparser

    subparser = add_command("setup", _run_setup)
    subparser.add_argument("--demand", required=True, help="demand history, CSV")
    subparser.add_argument("--weather", required=True, help="weather history, CSV")
    subparser.add_argument(
        "--start-day",
        required=True,
        help="first day that the daily job loads",
        **date_kwargs,
    )
    subparser.add_argument(
        "--holidays", help="holiday calendar, Parquet; default: Spain's"
    )
    subparser.add_argument(
        "--location-buckets",
        type=int,
        help="store each day in this many parts; for many locations",
    )
    location_group = subparser.add_mutually_exclusive_group(required=True)
    location_group.add_argument("--locations", help="location settings, Parquet")
    location_group.add_argument(
        "--location-id",
        type=int,
        help="the files are those of this one Spanish grid area",
    )

    add_command("backfill", _run_backfill).add_argument(
        "--start-day", required=True, **date_kwargs
    )
    add_command("load", _run_load)
    add_command("gate", _run_quality_gate).add_argument("--window-days", type=int)
    add_command("features", _run_features)
    add_command("train", _run_train, with_lineage=True).add_argument(
        "--degraded", action="store_true", help="only where signalled"
    )
    add_command("train-shared", _run_train_shared)
    add_command("promote", _run_promote)
    add_command("forecast", _run_forecast).add_argument(
        "--shared", action="store_true", help="use the shared model"
    )
    add_command("monitor", _run_monitor).add_argument(
        "--relog", action="store_true", help="also log late and changed hours"
    )
    add_command("daily", _run_daily, with_lineage=True)
    add_command("catch-up", _run_catch_up, with_lineage=True).add_argument(
        "--through", required=True, **date_kwargs
    )

    subparser = add_command("set-champion", _run_set_champion)
    subparser.add_argument("--version", required=True)
    model_group = subparser.add_mutually_exclusive_group(required=True)
    model_group.add_argument("--location-id", type=int)
    model_group.add_argument(
        "--shared", action="store_true", help="the version is one of the shared model"
    )

    subparser = add_command("reissue", _run_reissue)
    subparser.add_argument("--first-day", required=True, **date_kwargs)
    subparser.add_argument("--last-day", required=True, **date_kwargs)

    subparser = add_command("stream", _run_stream)
    subparser.add_argument("job", choices=STREAM_INPUTS)
    subparser.add_argument(
        "folders",
        nargs="+",
        help="one landing folder; for pairs, that of forecasts and that of demand",
    )
    subparser.add_argument("--files-per-batch", type=int, default=1000)
    subparser.add_argument(
        "--every",
        help="trigger interval, such as '5 minutes'; default: take what has arrived and stop",
    )
    subparser.add_argument(
        "--through",
        help="last day of demand features; default: tomorrow",
        **date_kwargs,
    )
    return parser
