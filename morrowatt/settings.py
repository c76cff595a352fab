"""Job settings, validated before any data is read."""

from __future__ import annotations

import json
import re
import tomllib
from collections.abc import Collection
from dataclasses import asdict, dataclass, fields, replace

from morrowatt.models.boosting import BoostParams

DAY_AHEAD_HOURS = 24
LOSSES = ("huber", "squared")
WEATHER_MEASURES = ("temp_c", "humidity", "wind_speed", "clouds_all")
CALENDAR_FEATURES = ("hour_of_day", "day_of_week", "month", "is_weekend", "is_holiday")


@dataclass(frozen=True)
class FeatureSettings:
    """Model feature settings. Demand more recent than ``min_lag_hours`` is not available at forecast time."""

    min_lag_hours: int = DAY_AHEAD_HOURS
    lags_hours: tuple[int, ...] = (24, 48, 168)
    rolling_windows_hours: tuple[int, ...] = (24, 168)
    min_window_share: float = 0.8
    weather_columns: tuple[str, ...] = WEATHER_MEASURES
    default_time_zone: str = "Europe/Madrid"

    def __post_init__(self) -> None:
        if not self.lags_hours or any(
            hours < 1 for hours in self.rolling_windows_hours
        ):
            raise ValueError(
                "Features need at least one lag, and rolling windows of one hour or more."
            )
        if self.min_lag_hours < DAY_AHEAD_HOURS:
            raise ValueError(
                f"A day-ahead forecast needs a minimum lag of at least {DAY_AHEAD_HOURS} hours."
            )
        if min(self.lags_hours) < self.min_lag_hours:
            raise ValueError(
                f"A lag of {min(self.lags_hours)} hours would leak: a day-ahead forecast only knows demand "
                f"that is at least {self.min_lag_hours} hours old."
            )
        if unknown := set(self.weather_columns) - set(WEATHER_MEASURES):
            raise ValueError(
                f"Unknown weather columns {sorted(unknown)}; the feed has {list(WEATHER_MEASURES)}."
            )

    @property
    def lags(self) -> dict[str, int]:
        return {f"lag_{hours}h": hours for hours in self.lags_hours}

    @property
    def rolling_means(self) -> dict[str, int]:
        return {f"rolling_mean_{hours}h": hours for hours in self.rolling_windows_hours}

    @property
    def demand_columns(self) -> list[str]:
        return [*self.lags, *self.rolling_means]

    @property
    def measured_columns(self) -> list[str]:
        return [*self.demand_columns, *self.weather_columns]

    @property
    def columns(self) -> list[str]:
        """All feature columns, in model input order."""
        return [*self.measured_columns, *CALENDAR_FEATURES]

    @property
    def shortest_lag(self) -> str:
        return min(self.lags, key=self.lags.get)

    @property
    def longest_lag(self) -> str:
        return max(self.lags, key=self.lags.get)

    @property
    def lookback_hours(self) -> int:
        """The age of the oldest reading that can affect a feature row."""
        return max(
            (
                *self.lags_hours,
                *(
                    self.min_lag_hours + hours - 1
                    for hours in self.rolling_windows_hours
                ),
            )
        )

    def min_values(self, window_hours: int) -> int:
        """Return the minimum number of readings required to compute a rolling mean."""
        return int(window_hours * self.min_window_share)

    def including(self, names: Collection[str]) -> FeatureSettings:
        """Return a copy with the named features added, ignoring unknown names and lags that would cause leakage."""

        def extend_hours(
            existing: tuple[int, ...], prefix: str, min_hours: int
        ) -> tuple[int, ...]:
            requested = {
                int(match[1])
                for name in names
                if (match := re.fullmatch(rf"{prefix}_([0-9]+)h", name))
            }
            return (
                *existing,
                *sorted(
                    hours for hours in requested - set(existing) if hours >= min_hours
                ),
            )

        return replace(
            self,
            lags_hours=extend_hours(self.lags_hours, "lag", self.min_lag_hours),
            rolling_windows_hours=extend_hours(
                self.rolling_windows_hours, "rolling_mean", 1
            ),
            weather_columns=tuple(
                name
                for name in WEATHER_MEASURES
                if name in (*self.weather_columns, *names)
            ),
        )


@dataclass(frozen=True)
class QualitySettings:
    """Quality gate thresholds, and the lookback windows checked before forecasting and before training."""

    max_null_fraction: float = 0.02
    demand_min_mw: float = 10_000
    demand_max_mw: float = 50_000
    expected_cities: int = 5
    daily_window_days: int = 7
    training_window_days: int = 30


@dataclass(frozen=True)
class TrainingSettings:
    """The train/validation/holdout split, and the percentage by which a challenger must beat the champion."""

    holdout_days: int = 14
    validation_days: int = 14
    min_improvement_pct: float = 1.0
    min_location_rows: int = 336


@dataclass(frozen=True)
class ModelSettings:
    """Gradient boosting hyperparameters. The first four apply to models fitted without a hyperparameter search.

    Features with more than ``max_bins`` values are binned into that many quantiles. ``loss`` and ``patience`` apply to
    the per-location models: ``huber`` is robust to faulty readings, and a trial stops early after ``patience``
    consecutive trees with no improvement in validation error. The shared model trains only on plausible labels, so it
    uses ``squared`` loss; its trials stop at the first tree that increases the validation error.
    """

    n_estimators: int = 200
    num_leaves: int = 16
    learning_rate: float = 0.06
    min_child_samples: int = 10
    max_bins: int = 255
    loss: str = "huber"
    patience: int = 20

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(
                f"Unknown loss {self.loss!r}; choose from {', '.join(LOSSES)}."
            )
        if min(*self.untuned, self.max_bins - 1, self.patience) <= 0:
            raise ValueError(
                "Model sizes, the learning rate and the patience must be positive, with two bins or more."
            )

    @property
    def untuned(self) -> BoostParams:
        return BoostParams(
            self.n_estimators,
            self.num_leaves,
            self.learning_rate,
            self.min_child_samples,
        )


@dataclass(frozen=True)
class SearchSettings:
    """Hyperparameter search settings. Ranges are inclusive; tree and leaf counts are upper bounds on model size."""

    n_trials: int = 20
    seed: int = 42
    n_estimators: tuple[int, int] = (200, 800)
    num_leaves: tuple[int, int] = (15, 127)
    learning_rate: tuple[float, float] = (0.01, 0.2)
    min_child_samples: tuple[int, int] = (10, 60)

    def __post_init__(self) -> None:
        if self.n_trials < 1:
            raise ValueError("A search needs at least one trial.")
        for low, high in (
            self.n_estimators,
            self.num_leaves,
            self.learning_rate,
            self.min_child_samples,
        ):
            if not 0 < low <= high:
                raise ValueError(
                    f"A search range must be positive and ascending, not {low} to {high}."
                )


@dataclass(frozen=True)
class MonitoringSettings:
    """Retraining is due after ``consecutive_days`` scored days above ``degradation_ratio`` times the baseline."""

    degradation_ratio: float = 1.25
    consecutive_days: int = 3


@dataclass(frozen=True)
class Settings:
    features: FeatureSettings = FeatureSettings()
    quality: QualitySettings = QualitySettings()
    training: TrainingSettings = TrainingSettings()
    model: ModelSettings = ModelSettings()
    search: SearchSettings = SearchSettings()
    monitoring: MonitoringSettings = MonitoringSettings()

    def to_json(self) -> str:
        """Serialize all settings to JSON for run metadata."""
        return json.dumps(asdict(self))

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load overrides of the defaults from a TOML file with one table per section. Unknown names raise an error."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        sections = {section.name: section.default for section in fields(cls)}
        for name, overrides in config.items():
            if name not in sections:
                raise ValueError(f"Unknown settings section [{name}] in {path}.")
            if unknown := set(overrides) - {
                setting.name for setting in fields(sections[name])
            }:
                raise ValueError(
                    f"Unknown settings {sorted(unknown)} in section [{name}] of {path}."
                )
            values = {
                key: tuple(value) if isinstance(value, list) else value
                for key, value in overrides.items()
            }
            sections[name] = replace(sections[name], **values)
        return cls(**sections)


DEFAULTS = Settings()
