import pytest

from morrowatt.cli import main
from morrowatt.sources import tables
from morrowatt.sources.warehouse import Warehouse
from morrowatt.streaming.tables import ACCURACY_WINDOWS
from tests.support import (
    make_alias_events,
    index_by,
    make_constant_model,
    demand_rows,
    populate_warehouse,
    make_df,
    hourly_timestamps,
    values,
    seasonal_demand,
    make_weather_rows,
    write_csv,
)

SETTINGS_TOML = """
[training]
holdout_days = 3
validation_days = 3
[search]
n_trials = 3
[quality]
expected_cities = 1
"""


def test_one_grid_area_goes_from_its_files_to_a_daily_forecast(spark, tmp_path):
    times = hourly_timestamps("2017-12-01", 33 * 24)
    demand = write_csv(
        tmp_path / "demand.csv",
        ["time", "total load forecast", "total load actual"],
        [
            [f"{ts}+00:00", 1.01 * seasonal_demand(ts), seasonal_demand(ts)]
            for ts in times[:-24]
        ],
    )
    weather = write_csv(
        tmp_path / "weather.csv",
        [
            "dt_iso",
            "city_name",
            "temp",
            "pressure",
            "humidity",
            "wind_speed",
            "clouds_all",
        ],
        [[f"{ts}+00:00", " Madrid", 288.15, 1013, 60, 3, 20] for ts in times],
    )
    (tmp_path / "settings.toml").write_text(SETTINGS_TOML)

    def run(*arguments):
        return main(
            [
                *arguments,
                "--root",
                str(tmp_path),
                "--env",
                "uat",
                "--settings",
                f"{tmp_path}/settings.toml",
            ]
        )

    files = ["--demand", demand, "--weather", weather]
    assert run("setup", *files, "--location-id", "1", "--start-day", "2018-01-01") == 0
    assert run("train", "--git-sha", "abc123") == 0
    assert run("daily") == 0
    assert run("daily") == 1, "the history has no further day"

    warehouse = Warehouse(spark, str(tmp_path), "uat")
    assert values(warehouse.read(tables.MODEL_VERSIONS), "tags.git_sha") == ["abc123"]
    forecast = index_by(warehouse.read(tables.FORECASTS), "target_hour", "predicted_mw")
    assert forecast == pytest.approx(
        {ts: seasonal_demand(ts) for ts in times[-24:]}, rel=0.05
    )


def test_an_unknown_environment_is_rejected_before_spark_starts():
    with pytest.raises(SystemExit):
        main(["daily", "--root", "anywhere", "--env", "staging"])


def test_steps_skip_a_location_that_failed_the_gate_and_serve_a_champion_with_a_retired_feature(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), "dev")
    times = hourly_timestamps("2018-01-01", 24)
    healthy, spoiled, outdated = keys = range(3)
    split = {
        "feature": "lag_72h",
        "threshold": 1.0,
        "null_left": True,
        "left_node": 1,
        "right_node": 2,
    }
    old_model = make_constant_model(outdated, "1", 1.0) | {
        "trees": [[split, {"leaf_mw": 1.0}, {"leaf_mw": 2.0}]]
    }
    demand = (
        demand_rows(healthy, times)
        + demand_rows(spoiled, times, lambda _: 1e7)
        + demand_rows(outdated, times)
    )
    contents = {
        tables.SOURCE_DEMAND: demand,
        tables.SOURCE_WEATHER: [
            row for key in keys for row in make_weather_rows(key, times)
        ],
        tables.MODEL_VERSIONS: [
            make_constant_model(healthy, "1", 3e4),
            make_constant_model(spoiled, "1", 3e4),
            old_model,
        ],
        tables.MODEL_ALIASES: make_alias_events(
            *((key, "champion", "1") for key in keys)
        ),
    }
    populate_warehouse(warehouse, contents)
    make_df(
        spark, tables.LOCATIONS, [{"location_id": key} for key in keys]
    ).createOrReplaceTempView("grid_areas")
    common = [
        "--root",
        str(tmp_path),
        "--env",
        "dev",
        "--table",
        "locations=grid_areas",
    ]
    for command in (
        "backfill --start-day 2018-01-02",
        "gate",
        "features",
        "forecast --schema demand",
    ):
        assert main([*command.split(), *common]) == 0
    assert set(values(spark.table("demand.features"), "location_id")) == {
        healthy,
        outdated,
    }
    assert (
        values(spark.table("demand.demand_forecasts"), "location_id")
        == [healthy] * 24 + [outdated] * 24
    )
