"""Spanish holiday calendar, the default for a single grid area that does not provide its own."""

from __future__ import annotations

from datetime import date, timedelta

from dateutil.easter import easter
from pyspark.sql import DataFrame, SparkSession

from morrowatt.sources.tables import HOLIDAYS

SPAIN = "ES"
# Fixed-date national holidays as (month, day). Good Friday is the only movable holiday.
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1),
    "Epiphany": (1, 6),
    "Labour Day": (5, 1),
    "Assumption": (8, 15),
    "National Day": (10, 12),
    "All Saints' Day": (11, 1),
    "Constitution Day": (12, 6),
    "Immaculate Conception": (12, 8),
    "Christmas Day": (12, 25),
}


def spanish_holidays(
    spark: SparkSession, years: range = range(1900, 2301)
) -> DataFrame:
    """Return Spain's national holidays. The default year range covers any metered history or forecast horizon."""
    rows = [
        (SPAIN, date(year, *month_day), name)
        for year in years
        for name, month_day in FIXED_HOLIDAYS.items()
    ]
    rows += [(SPAIN, easter(year) - timedelta(days=2), "Good Friday") for year in years]
    return spark.createDataFrame(rows, HOLIDAYS.schema)
