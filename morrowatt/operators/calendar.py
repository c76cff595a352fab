"""Calendar features in each location's local time zone. Keys and dates everywhere else are in UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    hour,
    lit,
    month,
    weekday,
)

SATURDAY = 5


def locales(locations_df: DataFrame) -> DataFrame:
    return locations_df.select("location_id", "time_zone", "country_code")


def local_time(ts_col: str, default_tz: str) -> Column:
    """Convert ``ts_col`` from UTC to the row's ``time_zone``, falling back to ``default_tz``."""
    return convert_timezone(lit("UTC"), coalesce("time_zone", lit(default_tz)), ts_col)


def add_calendar_features(
    df: DataFrame, holidays_df: DataFrame, ts_col: str, default_tz: str
) -> DataFrame:
    """Replace ``time_zone`` and ``country_code`` with the five local calendar features for ``ts_col``."""
    local_ts = col("local_time")
    holiday_flags_df = (
        holidays_df.select("country_code", "holiday_date")
        .distinct()
        .withColumn("is_holiday", lit(1))
    )
    feature_cols = {
        "hour_of_day": hour(local_ts),
        "day_of_week": weekday("holiday_date"),
        "month": month("holiday_date"),
        "is_weekend": (weekday("holiday_date") >= SATURDAY).cast("int"),
        "is_holiday": coalesce("is_holiday", lit(0)),
    }
    return (
        df.withColumn("local_time", local_time(ts_col, default_tz))
        .withColumn("holiday_date", local_ts.cast("date"))
        .join(holiday_flags_df, ["country_code", "holiday_date"], "left")
        .withColumns(feature_cols)
        .drop("local_time", "holiday_date", "country_code", "time_zone")
    )
