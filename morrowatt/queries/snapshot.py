"""Read-only table snapshots, their derived layers, and sandbox warehouses for running jobs against them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from morrowatt.functions.times import DAY, last_hour, midnight
from morrowatt.operators.cleaning import get_latest_demand, aggregate_regional_weather
from morrowatt.operators.features import Features, build_features
from morrowatt.operators.joins import filter_locations
from morrowatt.operators.registry import champions
from morrowatt.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    apply_runtime_settings,
    scale_shuffle_partitions,
)
from morrowatt.settings import DEFAULTS
from morrowatt.sources.tables import (
    BRONZE_DEMAND,
    BRONZE_WEATHER,
    FEATURE_GRIDS,
    HOLIDAYS,
    LOCATIONS,
    MODEL_ALIASES,
    MODEL_VERSIONS,
    SILVER_DEMAND,
    Table,
    feature_table,
)
from morrowatt.sources.warehouse import Warehouse

# Default query dates: the first day loaded after setup, the last day with demand data, and the timestamp of the
# following morning's run.
START_DAY = date(2018, 1, 1)
TODAY = date(2018, 3, 31)
NOW = datetime(2018, 4, 1, 5, 30)

FEATURES = feature_table(DEFAULTS.features)


class Snapshot:
    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = apply_runtime_settings(spark)
        self.data_dir = data_dir
        self._stored_actuals: DataFrame | None = None

    def read(self, table: Table) -> DataFrame:
        path = f"{self.data_dir}/{table.name}.parquet"
        scale_shuffle_partitions(self.spark, path)
        return table.conform(self.spark.read.schema(table.ddl).parquet(path))

    def actuals(self) -> DataFrame:
        return (
            get_latest_demand(self.read(BRONZE_DEMAND))
            if self._stored_actuals is None
            else self._stored_actuals
        )

    def with_stored_actuals(self) -> Snapshot:
        """Materialize silver demand once for queries that reuse it for labels, cutoffs and features."""
        self._stored_actuals = materialize(self.actuals())
        return self

    def weather(self) -> DataFrame:
        return aggregate_regional_weather(self.read(BRONZE_WEATHER))

    def features(self, today: date = TODAY, start_date: date | None = None) -> Features:
        """Build the features as they would be after the run for ``today``, optionally from ``start_date`` onward."""
        inputs = (
            self.actuals(),
            self.weather(),
            self.read(LOCATIONS),
            self.read(HOLIDAYS),
        )
        return build_features(
            *inputs,
            last_hour(today + DAY),
            DEFAULTS.features,
            start_date and midnight(start_date),
        )

    def layers(
        self, today: date = TODAY, start_date: date | None = None
    ) -> dict[Table, DataFrame]:
        """Return silver demand and the feature tables, computed on demand for read-only use in a sandbox."""
        features_df, grids_df, _ = self.features(today, start_date)
        feature_table_df = features_df.withColumn("first_written", lit(today))
        return {
            SILVER_DEMAND: self.actuals(),
            FEATURES: feature_table_df,
            FEATURE_GRIDS: grids_df,
        }

    def champions(self) -> DataFrame:
        """Return the champion model, if any, for each location in the locations table."""
        return filter_locations(
            champions(self.read(MODEL_ALIASES), self.read(MODEL_VERSIONS)),
            self.read(LOCATIONS),
        )

    def sandbox(
        self,
        *read_only: Table,
        copies: Iterable[Table] = (),
        derived: Mapping[Table, DataFrame] | None = None,
    ) -> Warehouse:
        """Create a warehouse that reads ``read_only`` tables in place and has writable ``copies`` of others."""
        table_overrides = {table: self.read(table) for table in read_only} | dict(
            derived or {}
        )
        warehouse = Warehouse(
            self.spark, new_scratch_path(self.spark, "sandbox"), "dev", table_overrides
        )
        run_concurrently(
            self.spark,
            [partial(warehouse.overwrite, table, self.read(table)) for table in copies],
        )
        return warehouse
