"""Column expressions for the tree ensembles in the model registry.

A model is stored as an array of trees, each an array of nodes with the root first. ``models.inference`` scores it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    flatten,
    lit,
    size,
)

TREES_TYPE = (
    "array<array<struct<feature: string, threshold: double, null_left: boolean, "
    "left_node: int, right_node: int, leaf_mw: double>>>"
)


def features_used(trees: Column) -> Column:
    """Return the distinct names of the features that a model splits on."""
    return array_distinct(array_compact(flatten(trees)["feature"]))


def uses_only_features(trees: Column, feature_names: Sequence[str]) -> Column:
    """Return whether a model splits only on features in ``feature_names``."""
    return size(array_except(features_used(trees), lit(list(feature_names)))) == 0
