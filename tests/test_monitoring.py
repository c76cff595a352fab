import logging
from datetime import date
from pathlib import Path

import pytest

from morrowatt.operators import accuracy
from morrowatt.settings import DEFAULTS
from morrowatt.sources import tables
from morrowatt.sources.tables import INFERENCE_LOG
from tests.support import parse_ts, demand_rows, make_df, hourly_timestamps, values

NOW = parse_ts("2018-01-05 05:30")


@pytest.fixture
def forecasted(spark, warehouse):
    """Return a warehouse with 3 days of forecasts and 2.5 days of actuals. The first day's forecast is 10% too high."""
    times = hourly_timestamps("2018-01-02", 72)
    forecasts = [
        {
            "location_id": 1,
            "forecast_date": ts.date(),
            "target_hour": ts,
            "model_version": "9",
        }
        | {"predicted_mw": 33_000.0 if ts.day == 2 else 30_000.0}
        for ts in times
    ]
    actuals = [
        row | {"tso_forecast_mw": 30_300.0}
        for row in demand_rows(1, times[:60], lambda _: 30_000.0)
    ]
    warehouse.overwrite(tables.FORECASTS, make_df(spark, tables.FORECASTS, forecasts))
    warehouse.overwrite(
        tables.SILVER_DEMAND, make_df(spark, tables.SILVER_DEMAND, actuals)
    )
    return warehouse


def test_retraining_requires_three_scored_days_strictly_above_threshold(spark):
    cases = [
        ([3, 4, 4, 4], 3.0, True),
        ([4, 4, None, 4, None], 3.0, True),
        ([3, 3, 3, 9], 3.0, False),
        ([4, 3.75, 4], 3.0, False),
        ([9, 9], 3.0, False),
        ([9, 9, 9], None, False),
        ([None], 3.0, False),
    ]
    metric_rows = [
        {
            "location_id": location_id,
            "forecast_date": date(2018, 1, 1 + 2 * day),
            "mape": mape,
        }
        for location_id, (mapes, _, _) in enumerate(cases)
        for day, mape in enumerate(mapes)
    ]
    baselines = [
        {"location_id": location_id, "baseline_mape": baseline}
        for location_id, (_, baseline, _) in enumerate(cases)
    ]
    daily_metrics = make_df(spark, tables.DAILY_METRICS, metric_rows)
    champions = make_df(spark, tables.RETRAIN_SIGNALS, baselines)
    for signal in (
        accuracy.retrain_signal(
            champions, daily_metrics, champions, DEFAULTS.monitoring
        ),
        accuracy.degradation_streaks(daily_metrics, champions, DEFAULTS.monitoring),
    ):
        assert values(signal, "location_id", "needs_retrain") == [
            (location_id, case[2]) for location_id, case in enumerate(cases)
        ]
