import pytest
from pyspark.sql.functions import lit

from morrowatt.functions import metrics, parsing, times
from morrowatt.sources.tables import INFERENCE_LOG
from tests.support import NAN, parse_ts, make_df, hourly_timestamps


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_offsets_are_converted_to_utc(evaluate):
    cases = {
        "2015-01-01 01:00:00+01:00": parse_ts("2015-01-01 00:00"),
        "2015-07-01 02:00:00+02:00": parse_ts("2015-07-01 00:00"),
        "2018-03-24 23:00:00-03:30": parse_ts("2018-03-25 02:30"),
    }
    assert evaluate(*(parsing.parse_utc(lit(text)) for text in cases)) == list(
        cases.values()
    )


def test_invalid_timestamps_parse_to_null(evaluate):
    texts = [
        "",
        "time",
        "2017-11-31 10:00:00+01:00",
        "2017-11-30 24:00:00+01:00",
        "2017-11-30 10:00:00",
    ]
    assert evaluate(*(parsing.parse_utc(lit(text)) for text in texts)) == [None] * len(
        texts
    )


def test_parse_number_accepts_only_decimal_strings(evaluate):
    cases = {" 2.5e3 ": 2500.0, "-.5": -0.5, "+7.": 7.0}
    cases |= dict.fromkeys(["", "NaN", "Infinity", "1d", "12f", "25,310", "-", "1\n"])
    assert evaluate(*(parsing.parse_number(lit(text)) for text in cases)) == list(
        cases.values()
    )


def test_strip_label_trims_only_surrounding_whitespace(evaluate):
    cases = {"\t Old  Town  ": "Old  Town", " ": "", None: ""}
    assert evaluate(*(parsing.strip_label(lit(text)) for text in cases)) == list(
        cases.values()
    )


def test_time_arithmetic_ignores_session_time_zone_dst_gap(evaluate):
    dst_gap_ts = times.timestamp(parse_ts("2018-03-25 02:38:10"))
    assert evaluate(
        times.window_start(dst_gap_ts, 5),
        times.window_start(dst_gap_ts, 1440),
        times.floor_to_hourly_step(
            times.timestamp(parse_ts("2018-03-24 20:45")), dst_gap_ts
        ),
        times.floor_to_hourly_step(
            times.timestamp(parse_ts("2018-03-25 02:39")), dst_gap_ts
        ),
        times.hours_of_day(dst_gap_ts),
    ) == [
        parse_ts("2018-03-25 02:35"),
        parse_ts("2018-03-25"),
        parse_ts("2018-03-25 01:45"),
        None,
        hourly_timestamps("2018-03-25", 24),
    ]


def test_mape_skips_missing_and_zero_actuals(spark):
    pairs = [(100.0, 110.0), (200.0, 180.0), (NAN, 5.0), (0.0, 5.0), (50.0, None)]
    inference_log = make_df(
        spark,
        INFERENCE_LOG,
        [
            {"actual_mw": actual, "predicted_mw": predicted}
            for actual, predicted in pairs
        ],
    )
    assert inference_log.agg(metrics.mape("predicted_mw", "actual_mw")).first()[
        0
    ] == pytest.approx(10.0)
    assert (
        inference_log.filter("actual_mw = 0")
        .agg(metrics.mape("predicted_mw", "actual_mw"))
        .first()[0]
        is None
    )


def test_promotion_requires_min_improvement_unless_no_champion_exists(evaluate):
    cases = {
        (5.0, None): True,
        (None, None): True,
        (4.9, 5.0): True,
        (99.0, 100.0): True,
    }
    cases |= {(4.97, 5.0): False, (5.5, 5.0): False, (None, 5.0): False}
    decisions = (
        metrics.should_promote(*(lit(error).cast("double") for error in pair), 1.0)
        for pair in cases
    )
    assert evaluate(*decisions) == list(cases.values())
