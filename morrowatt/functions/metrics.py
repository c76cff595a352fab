"""Forecast error metrics and the model promotion and retraining rules based on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)


def percentage_error(forecast: str, actual: str) -> Column:
    """Return the absolute percentage error, or null if either value is null or the actual is zero."""
    return try_divide(100 * F.abs(col(forecast) - col(actual)), F.abs(col(actual)))


def logged_error(forecast: str, actual: str) -> Column:
    """Return the inference log's hourly percentage error. It keeps the actual's sign to expose negative readings."""
    return try_divide(100 * F.abs(col(forecast) - col(actual)), col(actual))


def mape(forecast: str, actual: str) -> Column:
    """Aggregate: return the mean absolute percentage error, ignoring rows where the error is null."""
    return avg(percentage_error(forecast, actual))


def mae(forecast: str, actual: str) -> Column:
    return avg(F.abs(col(forecast) - col(actual)))


def mse(forecast: str, actual: str) -> Column:
    error = col(forecast) - col(actual)
    return avg(error * error)


def r_squared(forecast: str, actual: str) -> Column:
    """Aggregate: return the coefficient of determination over non-null pairs, or null if the actuals are constant."""
    paired_actual = _value_if_paired(actual, forecast)
    return when(
        _is_non_constant(paired_actual),
        1 - try_divide(mse(forecast, actual), var_pop(paired_actual)),
    )


def correlation(left: str, right: str) -> Column:
    """Aggregate: return the Pearson correlation of non-null pairs; null if a column is constant (``corr`` raises)."""
    x = _value_if_paired(left, right)
    y = _value_if_paired(right, left)
    return when(
        _is_non_constant(x) & _is_non_constant(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def pair_count(left: str, right: str) -> Column:
    return count(_value_if_paired(left, right))


def should_promote(
    challenger_mape: Column, champion_mape: Column, min_improvement_pct: float
) -> Column:
    """Return whether the champion's MAPE is null or the challenger's is lower by at least the relative margin."""
    is_better = challenger_mape <= champion_mape * ((100 - min_improvement_pct) / 100)
    return champion_mape.isNull() | coalesce(is_better, lit(False))


def is_degraded(daily_mape: Column, baseline_mape: Column, ratio: float) -> Column:
    """Return whether the daily MAPE is strictly above ``ratio`` times the baseline; false if either is null."""
    return coalesce(daily_mape > baseline_mape * ratio, lit(False))


def _value_if_paired(column: str, other_column: str) -> Column:
    return when(col(other_column).isNotNull(), col(column))


def _is_non_constant(value: Column) -> Column:
    """Compare min and max, since a constant's variance can be slightly above zero after merging partial aggregates."""
    return F.min(value) < F.max(value)
