"""A small synthetic snapshot in which nearly every location covers an edge case."""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from morrowatt.settings import DEFAULTS
from morrowatt.sources import tables
from tests.support import DAY, HOUR, NAN, make_arrow_table, parse_ts

(
    CLEAN,
    DIRTY,
    HALF_PAST,
    SHIFTED,
    CONSTANT,
    UNLISTED,
    ALL_NULL,
    FUTURE,
    STOPPED,
    NO_ROWS,
    NO_MODEL,
) = range(1, 12)
SNAPSHOT_END = parse_ts("2018-04-01 00:00")
MINUTE = timedelta(minutes=1)

DEMAND_SPANS = {
    CLEAN: (parse_ts("2018-02-10 00:00"), SNAPSHOT_END + 3 * HOUR),
    DIRTY: (parse_ts("2018-02-20 07:00"), SNAPSHOT_END),
    HALF_PAST: (parse_ts("2018-03-05 00:30"), SNAPSHOT_END),
    SHIFTED: (parse_ts("2018-03-14 00:00"), SNAPSHOT_END),
    CONSTANT: (parse_ts("2018-03-20 00:00"), SNAPSHOT_END),
    UNLISTED: (parse_ts("2018-03-22 00:00"), SNAPSHOT_END),
    ALL_NULL: (parse_ts("2018-03-30 00:00"), SNAPSHOT_END),
    FUTURE: (parse_ts("2018-04-03 00:00"), parse_ts("2018-04-04 00:00")),
    STOPPED: (parse_ts("2018-03-01 00:00"), parse_ts("2018-03-04 00:00")),
    NO_MODEL: (parse_ts("2018-03-25 00:00"), SNAPSHOT_END),
}
TIME_ZONES = {
    DIRTY: "America/Chicago",
    HALF_PAST: "Asia/Kolkata",
    SHIFTED: "Australia/Sydney",
}
MODEL_VERSIONS = ("2", "9", "10", "11", "12", "100000000000000000000")


def write_edge_case_snapshot(output_dir: Path) -> None:
    rng = random.Random(7)
    forecasts = list(_generate_forecasts(rng))
    rows_by_table = {
        tables.LOCATIONS: [
            {
                "location_id": location_id,
                "time_zone": TIME_ZONES.get(location_id),
                "country_code": (None, "XA", "XB")[location_id % 3],
            }
            for location_id in range(1, 12)
            if location_id != UNLISTED
        ],
        tables.HOLIDAYS: [
            {"country_code": "XA", "holiday_date": day, "holiday_name": name}
            for day in (date(2017, 12, 25), date(2018, 3, 30), date(2018, 4, 1))
            for name in ("Feast", "Feast", "Fair")
        ],
        tables.RAW_DEMAND: _assign_ids(_generate_raw_demand_rows(rng), "line_id", rng),
        tables.RAW_WEATHER: _assign_ids(
            _generate_raw_weather_rows(rng), "line_id", rng
        ),
        tables.BRONZE_DEMAND: _inject_duplicates(_generate_demand_rows(rng), rng),
        tables.BRONZE_WEATHER: _inject_duplicates(_generate_weather_rows(rng), rng),
        tables.FORECASTS: forecasts,
        tables.INFERENCE_LOG: list(_generate_monitoring_log(forecasts, rng)),
        tables.REQUESTS: 2 * _assign_ids(_generate_requests(rng), "request_id", rng),
        tables.MODEL_VERSIONS: list(_generate_model_versions(rng)),
        tables.MODEL_ALIASES: [
            {**event, "alias_event_id": n}
            for n, event in enumerate(_generate_alias_events(rng))
        ],
        tables.TUNING_TRIALS: 2 * _assign_ids(_generate_trials(rng), "trial_id", rng),
    }
    for table, rows in rows_by_table.items():
        rng.shuffle(rows)
        missing_cols = [name for name in table.optional if name not in rows[0]]
        pq.write_table(
            make_arrow_table(table, rows).drop_columns(missing_cols),
            output_dir / f"{table.name}.parquet",
        )


def _hourly_range(start: datetime, end: datetime) -> list[datetime]:
    return [start + step * HOUR for step in range(math.ceil((end - start) / HOUR))]


def _assign_ids(rows: Iterator[dict], id_col: str, rng: random.Random) -> list[dict]:
    rows = list(rows)
    rng.shuffle(rows)
    return [{**row, id_col: row_id} for row_id, row in enumerate(rows)]


def _inject_duplicates(rows: Iterator[dict], rng: random.Random) -> list[dict]:
    rows = _assign_ids(rows, "ingest_id", rng)
    return rows + [
        row for row in rows if row["location_id"] == DIRTY and rng.random() < 0.05
    ]


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _simulate_demand_mw(ts: datetime, rng: random.Random) -> float:
    return (
        28_000
        + 4_000 * math.sin(ts.hour / 24 * math.tau)
        - 3_000 * (ts.weekday() >= 5)
        + rng.gauss(0, 200)
    )


def _generate_demand_rows(rng: random.Random) -> Iterator[dict]:
    def make_reading(location_id: int, ts: datetime, days_late: int = 0) -> dict:
        demand = {CONSTANT: 20_000.1, ALL_NULL: rng.choice([None, NAN])}.get(
            location_id, _simulate_demand_mw(ts, rng)
        )
        if location_id == DIRTY:
            demand = _maybe_edge_case(
                rng, demand, None, NAN, 0.0, -900.0, 3e7, 10_000.0, 50_000.0
            )
        ingested_at = parse_ts(f"{ts.date()} 04:30") + (1 + days_late) * DAY
        ingested_at += (location_id == DIRTY) * rng.choice([0, 0, 0, 30]) * MINUTE
        tso_forecast = _maybe_edge_case(rng, _simulate_demand_mw(ts, rng), None, NAN)
        return {
            "location_id": location_id,
            "ts": ts,
            "demand_mw": demand,
            "tso_forecast_mw": tso_forecast,
            "ingested_at": ingested_at,
        }

    for location_id, span in DEMAND_SPANS.items():
        for ts in _hourly_range(*span):
            if location_id != DIRTY:
                yield make_reading(location_id, ts)
            elif ts.day != 12:
                yield from (
                    make_reading(location_id, ts, delay)
                    for delay in _maybe_edge_case(rng, [0], [], [0, 3], [2], [0, 1, 20])
                )
    yield make_reading(DIRTY, parse_ts("2018-03-20 10:15"))
    yield make_reading(DIRTY, parse_ts("2018-03-21 10:15"))
    yield make_reading(DIRTY, parse_ts("2018-03-27 10:00:00.000001"))
    yield make_reading(SHIFTED, parse_ts("2018-03-13 22:20"), days_late=15)
    yield make_reading(STOPPED, parse_ts("2018-03-04 05:45"))


def _generate_weather_rows(rng: random.Random) -> Iterator[dict]:
    for location_id in (CLEAN, DIRTY, HALF_PAST, CONSTANT, UNLISTED, NO_MODEL):
        for ts in _hourly_range(
            DEMAND_SPANS[location_id][0] - 2 * DAY, SNAPSHOT_END + DAY
        ):
            cities = ["Ash", "ash", "Birch", "Cedar", "Dew"]
            if location_id == DIRTY:
                cities = rng.choices([*cities, None, ""], k=rng.randrange(12))
            for city in cities:
                measures = {
                    name: rng.uniform(-3, 25)
                    for name in DEFAULTS.features.weather_columns
                }
                ingested_at = parse_ts(f"{ts.date()} 04:30")
                if location_id == DIRTY:
                    measures = {
                        name: _maybe_edge_case(rng, value, None, NAN)
                        for name, value in measures.items()
                    }
                    ingested_at += _maybe_edge_case(rng, 0 * DAY, 30 * MINUTE, 4 * DAY)
                yield {
                    "location_id": location_id,
                    "ts": ts,
                    "city": city,
                    **measures,
                    "ingested_at": ingested_at,
                }


def _make_raw_timestamp(ts: datetime, rng: random.Random) -> str | None:
    offset_minutes, offset = rng.choice(
        [(60, "+01:00"), (330, "+05:30"), (-210, "-03:30")]
    )
    invalid_values = (
        None,
        "",
        "time",
        "2017-02-30 10:00:00+01:00",
        f"{ts}",
        f"{ts}+01:00\n",
        f"{ts.isoformat()}+01:00",
    )
    return _maybe_edge_case(
        rng, f"{ts + offset_minutes * MINUTE}{offset}", *invalid_values
    )


def _make_raw_number(value: float, rng: random.Random) -> str | None:
    edge_cases = (
        None,
        "",
        "NaN",
        "Infinity",
        "1d",
        "25,310",
        f" {value:e} ",
        f"+{value:.0f}",
        "-.5",
        "0x1p3",
        "\t7",
    )
    return _maybe_edge_case(rng, f"{value:.2f}", *edge_cases)


def _generate_raw_demand_rows(rng: random.Random) -> Iterator[dict]:
    for location_id, start in (
        (CLEAN, "2017-12-22 00:00"),
        (HALF_PAST, "2017-12-29 00:30"),
        (FUTURE, "2018-01-02 00:00"),
    ):
        for ts in _hourly_range(parse_ts(start), parse_ts("2018-01-05 00:00")):
            for _ in range(_maybe_edge_case(rng, 1, 0, 3)):
                yield {
                    "location_id": location_id,
                    "time_iso": _make_raw_timestamp(ts, rng),
                    "total_load_actual": _make_raw_number(
                        _simulate_demand_mw(ts, rng), rng
                    ),
                    "total_load_forecast": _make_raw_number(
                        _simulate_demand_mw(ts, rng), rng
                    ),
                    "remark": _maybe_edge_case(
                        rng,
                        None,
                        'a, "b"',
                        "two\nlines",
                        "two\r\nlines",
                        "C:\\",
                        '\\"',
                        "#",
                    ),
                }


def _generate_raw_weather_rows(rng: random.Random) -> Iterator[dict]:
    cities = [
        "Ash",
        " Ash",
        "\tAsh\u00a0",
        "ASH",
        "Ørn\u2003",
        "Old  Town",
        "\U0001d538",
        "\uff21",
        None,
        " ",
        "",
    ]
    for location_id, ts in itertools.product(
        (CLEAN, UNLISTED),
        _hourly_range(parse_ts("2017-12-29 00:00"), parse_ts("2018-01-04 00:00")),
    ):
        for city in rng.choices(cities, k=4):
            measures = {
                column: _make_raw_number(280.0 + ts.hour, rng)
                for column in tables.RAW_WEATHER.columns[4:8]
            }
            yield {
                "location_id": location_id,
                "dt_iso": _make_raw_timestamp(ts, rng),
                "city_name": city,
                **measures,
                "sky": "clear",
            }


def _generate_forecasts(rng: random.Random) -> Iterator[dict]:
    for location_id in (CLEAN, DIRTY, CONSTANT, UNLISTED, NO_ROWS, NO_MODEL):
        for ts in _hourly_range(parse_ts("2018-03-16 00:00"), SNAPSHOT_END + 5 * HOUR):
            failed = ts.day == 26 or location_id == NO_ROWS
            bias = 1.0 if ts.day in (20, 24) else 1.2
            yield {
                "location_id": location_id,
                "forecast_date": ts.date(),
                "target_hour": ts + 20 * MINUTE * (ts.hour == 4),
                "predicted_mw": (
                    NAN
                    if failed
                    else _maybe_edge_case(
                        rng, bias * _simulate_demand_mw(ts, rng), None
                    )
                ),
                "forecast_created_at": parse_ts(f"{ts.date()}"),
                "model_version": _maybe_edge_case(rng, "9", "10", "77"),
            }


def _generate_monitoring_log(
    forecasts: list[dict], rng: random.Random
) -> Iterator[dict]:
    for forecast in forecasts:
        ts = forecast["target_hour"]
        for copy_index in range(
            _maybe_edge_case(rng, 1, 0, 2) if ts < parse_ts("2018-03-29") else 0
        ):
            actual = (
                20_000.1
                if forecast["location_id"] == CONSTANT
                else _simulate_demand_mw(ts, rng)
            )
            yield forecast | {
                "model_version": "10" if copy_index else forecast["model_version"],
                "actual_mw": _maybe_edge_case(
                    rng,
                    actual,
                    NAN,
                    0.0,
                    *[-900.0, 6e4] * (forecast["location_id"] == DIRTY),
                ),
                "tso_forecast_mw": _maybe_edge_case(
                    rng, _simulate_demand_mw(ts, rng), None, NAN
                ),
                "scored_at": forecast["forecast_created_at"]
                + DAY
                + 5 * HOUR
                + (4 + copy_index) * MINUTE,
            }


def _generate_requests(rng: random.Random) -> Iterator[dict]:
    for _ in range(400):
        ts = (
            parse_ts("2018-02-25")
            + rng.randrange(40 * 24) * HOUR
            + rng.choice([0, 0, 20, 30, 59]) * MINUTE
        )
        yield {
            "location_id": _maybe_edge_case(rng, rng.randrange(1, 13), None),
            "ts": _maybe_edge_case(rng, ts, None, parse_ts("2030-01-01")),
            "requested_at": parse_ts("2018-03-08 05:00") + rng.randrange(25) * DAY,
        }


def _generate_tree(rng: random.Random) -> list[dict]:
    def make_split(left: int, right: int) -> dict:
        feature = rng.choice(DEFAULTS.features.columns)
        threshold = (
            27_000.0
            if feature in DEFAULTS.features.demand_columns
            else rng.choice([0.0, 3.0, 11.0])
        )
        rule = {
            "feature": feature,
            "threshold": threshold,
            "null_left": rng.random() < 0.5,
        }
        return {**rule, "left_node": left, "right_node": right}

    leaves = [{"leaf_mw": float(rng.randrange(4_000, 7_000))} for _ in range(4)]
    return _maybe_edge_case(
        rng,
        [make_split(1, 2), leaves[0], make_split(4, 3), make_split(5, 6), *leaves[1:]],
        leaves[:1],
    )


def _generate_model_versions(rng: random.Random) -> Iterator[dict]:
    mape_values = [
        "2.0000",
        "1.9800",
        "1.9801",
        "1.9000",
        "1.8810",
        "2.5e0",
        "nan",
        None,
    ]
    for location_id, version in itertools.product(range(1, NO_MODEL), MODEL_VERSIONS):
        tags = {
            "git_sha": f"commit-{version}",
            "holdout_mape": rng.choice(mape_values),
            "tso_holdout_mape": "1.1000",
        }
        yield {
            "location_id": location_id,
            "model_version": version,
            "run_id": rng.choice([None, "a", "b", "c"]),
            "created_at": parse_ts("2018-03-01"),
            "tags": (
                tags | {"holdout_mape": "2.0000"}
                if location_id == CLEAN
                else _maybe_edge_case(rng, tags, None)
            ),
            "trees": [_generate_tree(rng) for _ in range(5)],
        }


def _generate_alias_events(rng: random.Random) -> Iterator[dict]:
    for location_id, alias in itertools.product(
        range(1, 12), ("champion", "challenger")
    ):
        for version in [
            *rng.choices([*MODEL_VERSIONS, "77"], k=4),
            "77" if location_id == SHIFTED else rng.choice(MODEL_VERSIONS),
        ]:
            set_at = (
                parse_ts("2018-03-10 05:00")
                + rng.randrange(18) * DAY
                + rng.choice([0, 1]) * MINUTE
            )
            yield {
                "location_id": location_id,
                "alias_name": alias,
                "model_version": version,
                "set_at": set_at,
            }


def _generate_trials(rng: random.Random) -> Iterator[dict]:
    for location_id, run_id, i in itertools.product(range(1, 12), "abz", range(4)):
        params = {
            "n_estimators": 200 + i,
            "learning_rate": _maybe_edge_case(rng, 0.1, NAN),
            "min_child_samples": 10,
        }
        yield {
            "location_id": location_id,
            "run_id": run_id,
            "trial_no": i // 2,
            "params": params,
            "val_mape": rng.choice([None, NAN] + [2.0, 3.0] * (run_id != "z")),
            "finished_at": parse_ts("2018-03-01"),
        }
