"""Logistic regression on a few features of a bounded sample, applied as a column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, log, log1p

MAX_STEPS = 100
# A weak prior on the intercept keeps it finite when the sample has only one class.
INTERCEPT_PENALTY = 0.01


@dataclass(frozen=True)
class LogisticModel:
    weights: dict[str, float]
    intercept: float

    def log_odds(self, features: Mapping[str, Column]) -> Column:
        return sum(
            (features[name] * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


def fit_logistic(
    sample: DataFrame, features: Sequence[str], penalty: float = 1.0
) -> LogisticModel:
    """Fit a model of ``label`` using Newton's method, with an L2 penalty on the standardised features.

    ``sample`` is collected to the driver, so the caller must limit its size.
    """
    table = sample.select(
        *(col(name).cast("double") for name in (*features, "label"))
    ).toArrow()
    if not len(table):
        return LogisticModel({}, 0.0)
    rows = np.column_stack([column.to_numpy() for column in table.columns])
    # Sort the rows so that floating-point sums, and therefore the model, do not depend on partitioning.
    rows = rows[np.lexsort(rows.T)]
    values, labels = rows[:, :-1], rows[:, -1]
    mean = values.mean(axis=0)
    std = np.maximum(values.std(axis=0), 0.01)
    design = np.column_stack([(values - mean) / std, np.ones(len(rows))])
    penalties = np.append(np.full(len(features), penalty), INTERCEPT_PENALTY)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).sum()
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + np.diag(
            penalties
        )
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalties * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    coefficients = weights[:-1] / std
    return LogisticModel(
        dict(zip(features, coefficients.tolist())),
        float(weights[-1] - coefficients @ mean),
    )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def logit(probability: Column) -> Column:
    return log(probability) - log1p(-probability)
