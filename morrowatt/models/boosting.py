"""Histogram gradient boosting for one location's hourly history, run inside a Spark task.

MLlib distributes a single model across the cluster and cannot train many small models in parallel, so this module
covers that case. Trees are exported in the registry format and scored like any other stored model.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

# Huber loss limits the influence of outliers by clipping residuals at a multiple of the median absolute residual. The
# threshold is floored at a fraction of median demand so rare day types can still be learned once common ones fit well.
HUBER_MEDIANS = 5.0
HUBER_MIN_SHARE = 0.05
# Size of the per-fit LRU cache of leaves. It affects only performance, not the resulting trees.
REMEMBERED_LEAVES = 512


class BoostParams(NamedTuple):
    n_estimators: int
    num_leaves: int
    learning_rate: float
    min_child_samples: int


class Splits(NamedTuple):
    """Candidate splits learned from the first ``fit_count`` rows, ordered by column and then by ascending threshold.

    Row ``r`` goes left at split ``s`` if ``cells[r, column[s]] <= s``; ``rules[s]`` is the same test on raw features.
    ``left_members(s)`` returns those rows as an integer bitmask, cached across all trials of a hyperparameter search.
    """

    cells: np.ndarray
    column: np.ndarray
    rules: list[dict]
    fit_count: int
    left_members: Callable[[int], int]


class Tree(NamedTuple):
    """A tree as ordered ``(leaf, split)`` steps. The left child keeps the leaf ID; the right gets the next free ID."""

    steps: list[tuple[int, int]]
    leaf_values: np.ndarray


@dataclass
class _Leaf:
    """Cached, residual-independent statistics for a set of training rows. Each field is computed lazily.

    ``sizes`` holds the left child's weight for each split. ``allowed`` caches the ``_allowed_splits`` result for them.
    """

    rows: np.ndarray | None = None
    sizes: np.ndarray | None = None
    allowed: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None


def candidate_splits(
    features: dict[str, np.ndarray], fit_count: int, max_bins: int
) -> Splits:
    """Build candidate splits from each feature's distinct values, or from ``max_bins`` quantiles if there are more.

    Missing values are tried on both sides of a split.
    """
    cells, column_ids, rules = [], [], []
    for name, values in features.items():
        is_missing = np.isnan(values)
        finite_values = values[:fit_count][np.isfinite(values[:fit_count])]
        if not finite_values.size:
            continue
        if len(edges := np.unique(finite_values)) > max_bins:
            edges = np.unique(
                np.quantile(
                    finite_values, np.linspace(0, 1, max_bins + 1)[1:], method="lower"
                )
            )
        thresholds = [*edges[:-1].tolist(), np.inf]
        median_bin = int(np.searchsorted(thresholds, np.median(finite_values)))
        for missing_bin in (
            (0, len(thresholds) - 1) if is_missing[:fit_count].any() else (median_bin,)
        ):
            column_ids += [len(cells)] * len(thresholds)
            cells.append(
                len(rules)
                + np.where(is_missing, missing_bin, np.searchsorted(thresholds, values))
            )
            rules += [
                {
                    "feature": name,
                    "threshold": threshold,
                    "null_left": missing_bin <= bin_index,
                }
                for bin_index, threshold in enumerate(thresholds)
            ]

    @cache
    def get_left_mask(split: int) -> int:
        return int.from_bytes(
            np.packbits(cells[column_ids[split]] <= split, bitorder="little"), "little"
        )

    return Splits(
        np.column_stack(cells), np.array(column_ids), rules, fit_count, get_left_mask
    )


def boost(
    splits: Splits,
    label: np.ndarray,
    weight: np.ndarray,
    params: BoostParams,
    loss: str,
    early_stopping_rounds: int,
) -> tuple[list[Tree], float | None]:
    """Train on the first ``splits.fit_count`` rows and return the trees and the validation MAPE on any remaining rows.

    Training stops at ``n_estimators``, or after ``early_stopping_rounds`` consecutive trees without any improvement.
    """
    fit_count = splits.fit_count
    base_score = float(np.median(label[:fit_count]))
    predicted = np.full(len(label), base_score)
    trees = []
    best_error = np.inf
    best_iteration = 0
    val_rows = fit_count + np.flatnonzero(
        (label[fit_count:] != 0) & np.isfinite(label[fit_count:])
    )
    error_weight = (
        100
        * weight[val_rows]
        / np.abs(label[val_rows])
        / max(weight[val_rows].sum(), 1)
    )
    grow_tree = _make_tree_grower(splits, weight[:fit_count], params)
    while len(trees) < min(params.n_estimators, best_iteration + early_stopping_rounds):
        residual = label[:fit_count] - predicted[:fit_count]
        if loss == "huber":
            median_abs_residual = np.partition(np.abs(residual), fit_count // 2)[
                fit_count // 2
            ]
            huber_delta = max(
                HUBER_MEDIANS * median_abs_residual, HUBER_MIN_SHARE * abs(base_score)
            )
            residual = residual.clip(-huber_delta, huber_delta)
        tree, row_leaf_ids = grow_tree(residual * weight[:fit_count])
        predicted += tree.leaf_values[row_leaf_ids]
        trees.append(tree if trees else Tree(tree.steps, tree.leaf_values + base_score))
        error = float(
            (error_weight * np.abs(predicted[val_rows] - label[val_rows])).sum()
        )
        if error < best_error or not val_rows.size or not best_iteration:
            best_error, best_iteration = error, len(trees)
    return trees[:best_iteration], best_error if val_rows.size else None


def _make_tree_grower(
    splits: Splits, weight: np.ndarray, params: BoostParams
) -> Callable[[np.ndarray], tuple[Tree, np.ndarray]]:
    """Build a function that fits a tree to weighted training residuals and returns it with each row's leaf ID.

    Trees grow leaf-wise, splitting the leaf with the highest gain up to ``num_leaves``. Only the smaller child's
    histogram is built from its rows; the larger child's comes from subtracting it from the parent's. Successive trees
    share most of their leaves, so leaves are cached by their row bitmask to avoid recomputing their weight sums.
    """
    (n_rows, n_cols), min_weight, column_ids = (
        splits.cells.shape,
        params.min_child_samples,
        splits.column.astype(float),
    )
    train_mask = (1 << splits.fit_count) - 1
    get_leaf_stats = lru_cache(REMEMBERED_LEAVES)(lambda mask: _Leaf())

    def build_histogram(
        mask: int, cell_residuals: np.ndarray
    ) -> tuple[np.ndarray, _Leaf]:
        if (stats := get_leaf_stats(mask)).rows is None:
            stats.rows = _unpack_bits(
                mask.to_bytes(n_rows // 8 + 1, "little")
            ).nonzero()[0]
        cells = splits.cells.take(stats.rows, 0)
        if stats.sizes is None:
            stats.sizes = _left_of_splits(
                cells, weight[stats.rows].repeat(n_cols), column_ids
            )
        return (
            _left_of_splits(
                cells, cell_residuals.take(stats.rows, 0).ravel(), column_ids
            ),
            stats,
        )

    def push_best_split(heap: list, leaf: int, sums: np.ndarray, stats: _Leaf) -> None:
        if (total_weight := stats.sizes.item(-1)) < 2 * min_weight:
            return
        if stats.allowed is None:
            stats.allowed = _allowed_splits(stats.sizes, min_weight)
        allowed, left_weights, weight_products = stats.allowed
        if len(allowed):
            gains = left_weights * (sums.item(-1) / total_weight)
            gains -= sums[allowed]
            gains *= gains
            gains /= weight_products
            if (gain := gains.item(best_index := gains.argmax())) > 1e-12:
                heapq.heappush(
                    heap,
                    (
                        -total_weight * gain,
                        leaf,
                        allowed.item(best_index),
                        sums,
                        stats.sizes,
                    ),
                )

    def grow_tree(residual: np.ndarray) -> tuple[Tree, np.ndarray]:
        cell_residuals = residual.repeat(n_cols).reshape(-1, n_cols)
        leaf_masks = [(1 << n_rows) - 1]
        steps = []
        heap = []
        push_best_split(heap, 0, *build_histogram(train_mask, cell_residuals))
        while heap and len(leaf_masks) < params.num_leaves:
            _, leaf, split, sums, weight_sums = heapq.heappop(heap)
            left_mask = leaf_masks[leaf] & splits.left_members(split)
            left_weight = weight_sums.item(split)
            right_weight = weight_sums.item(-1) - left_weight
            smaller, larger = (
                (leaf, len(leaf_masks))
                if left_weight <= right_weight
                else (len(leaf_masks), leaf)
            )
            leaf_masks.append(leaf_masks[leaf] ^ left_mask)
            leaf_masks[leaf] = left_mask
            steps.append((leaf, split))
            if (
                max(left_weight, right_weight) >= 2 * min_weight
                and len(leaf_masks) < params.num_leaves
            ):
                smaller_sums, smaller_stats = build_histogram(
                    leaf_masks[smaller] & train_mask, cell_residuals
                )
                if (
                    larger_stats := get_leaf_stats(leaf_masks[larger] & train_mask)
                ).sizes is None:
                    larger_stats.sizes = weight_sums - smaller_stats.sizes
                sums -= smaller_sums
                push_best_split(heap, smaller, smaller_sums, smaller_stats)
                push_best_split(heap, larger, sums, larger_stats)
        row_leaf_ids = _leaf_numbers(leaf_masks, n_rows)
        sums, weight_sums = (
            np.bincount(row_leaf_ids[: splits.fit_count], values)
            for values in (residual, weight)
        )
        return Tree(steps, params.learning_rate * sums / weight_sums), row_leaf_ids

    return grow_tree


def _left_of_splits(
    cells: np.ndarray, values: np.ndarray, column_ids: np.ndarray
) -> np.ndarray:
    """Sum ``values`` over the ``cells`` on the left side of each split."""
    # Each column's histogram sums to the leaf total, so a single cumulative sum covers all columns.
    cumulative = np.add.accumulate(np.bincount(cells.ravel(), values, len(column_ids)))
    cumulative -= cumulative.item(-1) / cells.shape[1] * column_ids
    return cumulative


def _allowed_splits(
    weight_sums: np.ndarray, min_weight: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return splits with at least ``min_weight`` per child, their left weights, and their left * right weights."""
    total_weight = weight_sums.item(-1)
    [allowed] = (
        (weight_sums >= min_weight) & (weight_sums <= total_weight - min_weight)
    ).nonzero()
    left_weights = weight_sums[allowed]
    return allowed, left_weights, left_weights * (total_weight - left_weights)


def _unpack_bits(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").view(bool)


def _leaf_numbers(leaf_masks: list[int], n_rows: int) -> np.ndarray:
    leaf_ids = np.arange(len(leaf_masks), dtype=np.min_scalar_type(len(leaf_masks)))
    is_member = _unpack_bits(
        b"".join([mask.to_bytes(n_rows // 8 + 1, "little") for mask in leaf_masks])
    )
    masked_ids = (
        is_member.view(np.uint8).reshape(len(leaf_masks), -1) * leaf_ids[:, None]
    )
    return masked_ids.max(axis=0)[:n_rows].astype(np.intp)


def to_registry_nodes(tree: Tree, splits: Splits) -> list[dict]:
    """Convert a tree to the list of nodes stored in the model registry."""
    nodes, leaf_node_ids = {}, [0]
    for leaf, split in tree.steps:
        left_id = 2 * len(leaf_node_ids) - 1
        nodes[leaf_node_ids[leaf]] = {
            **splits.rules[split],
            "left_node": left_id,
            "right_node": left_id + 1,
        }
        leaf_node_ids[leaf] = left_id
        leaf_node_ids.append(left_id + 1)
    nodes |= {
        node_id: {"leaf_mw": value}
        for node_id, value in zip(leaf_node_ids, tree.leaf_values.tolist())
    }
    return [nodes[node_id] for node_id in range(len(nodes))]
