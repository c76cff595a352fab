"""Strict parsers for strings in history files and registry tags. Malformed input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, expr, lit, nanvl, substring, when

ZERO_CELSIUS_IN_KELVIN = 273.15

_OFFSET_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]([01]\d|2[0-3]):[0-5]\d\z"
)
_DECIMAL_PATTERN = r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
# The characters with Unicode's White_Space property.
_WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def parse_utc(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS+HH:MM`` timestamp and convert it to UTC."""
    local_ts = substring(text, 1, 19).try_cast("timestamp_ntz")
    minutes = substring(text, 21, 2).try_cast("int") * 60 + substring(
        text, 24, 2
    ).try_cast("int")
    offset_minutes = when(substring(text, 20, 1) == "-", -minutes).otherwise(minutes)
    return when(
        text.rlike(_OFFSET_TIMESTAMP_PATTERN),
        local_ts - expr("INTERVAL 1 MINUTE") * offset_minutes,
    )


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal with optional sign, fraction, exponent and space padding. A plain cast would accept ``1d``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))


def strip_label(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Null becomes an empty string."""
    return coalesce(btrim(text, lit(_WHITESPACE_CHARS)), lit(""))


def kelvin_to_celsius(kelvin: Column) -> Column:
    return kelvin - ZERO_CELSIUS_IN_KELVIN


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark counts NaN, sorts it above all numbers and propagates it through averages."""
    return nanvl(value, lit(None).cast("double"))


def version_number(version: Column) -> Column:
    """Cast a model version to a number so ``'10'`` sorts after ``'9'``. Non-numeric shared versions become null."""
    return version.try_cast("decimal(38, 0)")
