"""Load raw lines from the history files into the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from morrowatt.operators import cleaning
from morrowatt.operators.timegrid import get_shuffle_partitions
from morrowatt.session import cached
from morrowatt.sources.tables import (
    REJECTED_DEMAND,
    REJECTED_WEATHER,
    SOURCE_DEMAND,
    SOURCE_WEATHER,
)
from morrowatt.sources.warehouse import Warehouse


def load_demand(warehouse: Warehouse, lines: DataFrame) -> None:
    """Overwrite source demand with one row per location and timestamp, quarantining invalid timestamps."""
    with cached(_repartition_lines(lines)) as lines:
        _quarantine_demand(warehouse, lines)
        warehouse.overwrite(SOURCE_DEMAND, cleaning.standardize_demand(lines))


def load_weather(warehouse: Warehouse, lines: DataFrame) -> None:
    """Overwrite source weather with one row per location, timestamp and city, quarantining invalid timestamps."""
    with cached(_repartition_lines(lines)) as lines:
        _quarantine_weather(warehouse, lines)
        warehouse.overwrite(SOURCE_WEATHER, cleaning.standardize_weather(lines))


def audit_lines(
    warehouse: Warehouse, demand_lines: DataFrame, weather_lines: DataFrame
) -> DataFrame:
    """Quarantine lines with invalid timestamps in both feeds and return audit counts per location and feed."""
    _quarantine_demand(warehouse, demand_lines)
    _quarantine_weather(warehouse, weather_lines)
    demand = cleaning.audit_parsed_lines(
        cleaning.parse_demand_lines(demand_lines), ["ts"], "demand_mw"
    )
    weather = cleaning.audit_parsed_lines(
        cleaning.parse_weather_lines(weather_lines), ["ts", "city"], "temp_c"
    )
    audit_df = demand.withColumn("feed", lit("demand")).unionByName(
        weather.withColumn("feed", lit("weather"))
    )
    return audit_df.select("location_id", "feed", *demand.drop("location_id").columns)


def _repartition_lines(lines: DataFrame) -> DataFrame:
    """Repartition to parallelize downstream work: a file with quoted newlines is unsplittable, so one task reads it."""
    return lines.repartition(get_shuffle_partitions(lines), "line_id")


def _quarantine_demand(warehouse: Warehouse, lines: DataFrame) -> None:
    warehouse.overwrite(
        REJECTED_DEMAND, cleaning.filter_invalid_timestamps(lines, "time_iso")
    )


def _quarantine_weather(warehouse: Warehouse, lines: DataFrame) -> None:
    warehouse.overwrite(
        REJECTED_WEATHER, cleaning.filter_invalid_timestamps(lines, "dt_iso")
    )
