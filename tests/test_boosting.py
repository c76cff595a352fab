import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings

from morrowatt.models import boosting
from morrowatt.models.boosting import (
    BoostParams,
    boost,
    candidate_splits,
    to_registry_nodes,
)

SPLIT_FIELDS = {
    "feature": pa.string(),
    "threshold": pa.float64(),
    "null_left": pa.bool_(),
}
NODE_TYPE = pa.struct(
    SPLIT_FIELDS
    | {"left_node": pa.int32(), "right_node": pa.int32(), "leaf_mw": pa.float64()}
)
MODEL_TYPE = pa.list_(pa.list_(NODE_TYPE))
PARAMS = BoostParams(
    n_estimators=120, num_leaves=16, learning_rate=0.1, min_child_samples=5
)


def fit(features, label, params, weight=None, loss="huber"):
    splits = candidate_splits(features, len(label), 255)
    trees, _ = boost(
        splits,
        label,
        np.ones(len(label)) if weight is None else weight,
        params,
        loss,
        20,
    )
    return [to_registry_nodes(tree, splits) for tree in trees]


def find_leaf_index(nodes, row):
    node_index = 0
    while "feature" in (node := nodes[node_index]):
        value = row[node["feature"]]
        goes_left = node["null_left"] if np.isnan(value) else value <= node["threshold"]
        node_index = node["left_node"] if goes_left else node["right_node"]
    return node_index


def columns_to_rows(features):
    return [dict(zip(features, row)) for row in zip(*features.values())]


def predict(trees, features):
    return np.array(
        [
            sum(tree[find_leaf_index(tree, row)]["leaf_mw"] for tree in trees)
            for row in columns_to_rows(features)
        ]
    )


def mape(predicted, actual):
    return 100 * np.mean(np.abs(predicted - actual) / actual)


def make_daily_cycle_dataset(n_rows=720):
    hour = np.arange(n_rows) % 24.0
    demand = 28_000 + 4_000 * np.sin(hour / 24 * 2 * np.pi)
    return {
        "lag": demand - 0.24,
        "hour": hour,
        "never_known": np.full(n_rows, np.nan),
    }, demand


def test_model_is_robust_to_extreme_outliers():
    features, demand = make_daily_cycle_dataset()
    demand_with_outliers = np.where(np.arange(720) % 97 == 0, 1000 * demand, demand)
    trees = fit(features, demand_with_outliers, PARAMS)
    assert mape(predict(trees, features), demand) < 0.5


def test_single_tree_separates_all_hours_of_day():
    hour = np.arange(240) % 24.0
    demand = np.random.default_rng(1).uniform(1e4, 5e4, 24)[hour.astype(int)]
    trees = fit({"hour": hour}, demand, BoostParams(1, 24, 1.0, 1), loss="squared")
    assert predict(trees, {"hour": hour}) == pytest.approx(demand)


@pytest.mark.parametrize("num_leaves", [1, 3, 23, 127])
def test_tree_grows_to_num_leaves(num_leaves):
    x = np.arange(250.0)
    [tree] = fit({"x": x}, x**2, BoostParams(1, num_leaves, 1.0, 1), loss="squared")
    assert sum("leaf_mw" in node for node in tree) == num_leaves


def test_low_learning_rate_stops_early_only_without_validation_improvement():
    features, demand = make_daily_cycle_dataset()
    splits = candidate_splits(features, 480, 255)
    low_rate_params = BoostParams(300, 16, 0.001, 5)
    assert (
        len(boost(splits, demand, np.ones(720), low_rate_params, "huber", 20)[0]) == 300
    )
    flat_validation_demand = np.where(np.arange(720) < 480, demand, 28_000)
    assert (
        len(
            boost(
                splits,
                flat_validation_demand,
                np.ones(720),
                low_rate_params,
                "huber",
                20,
            )[0]
        )
        == 1
    )


def test_learns_from_informative_missing_values():
    x = np.tile([1.0, 2.0, 3.0, np.nan], 30)
    demand = np.where(np.isnan(x), 40_000.0, 20_000.0 + 100 * x)
    trees = fit({"x": x}, demand, PARAMS._replace(n_estimators=400))
    assert predict(trees, {"x": x[:4]}) == pytest.approx(demand[:4], rel=0.01)


def test_stump_split_matches_brute_force():
    rng = np.random.default_rng(3)
    features = {name: rng.integers(0, 6, 300).astype(float) for name in "abc"}
    label = rng.uniform(90, 110, 300)
    weight = rng.integers(1, 4, 300).astype(float)

    def squared_error(split):
        left_mask = features[split[0]] <= split[1]
        return sum(
            np.cov(label[mask], fweights=weight[mask], ddof=0) * weight[mask].sum()
            for mask in (left_mask, ~left_mask)
        )

    [[root, *_]] = fit(features, label, BoostParams(1, 2, 1.0, 1), weight)
    assert (root["feature"], root["threshold"]) == min(
        ((n, t) for n in features for t in range(5)), key=squared_error
    )


def make_chain_tree(depth: int) -> list[dict]:
    """Build a tree that predicts ``ceil(x)`` clipped to ``[0, depth]``, or ``depth`` if ``x`` is missing."""
    nodes = []
    for level in range(depth):
        split = {"feature": "x", "threshold": float(level), "null_left": False}
        nodes += [
            {**split, "left_node": 2 * level + 1, "right_node": 2 * level + 2},
            {"leaf_mw": float(level)},
        ]
    return [*nodes, {"leaf_mw": float(depth)}]


def test_skips_histograms_once_leaf_limit_is_reached():
    class CountingArray(np.ndarray):
        gathered = 0

        def take(self, *args, **kwargs):
            CountingArray.gathered += 1
            return np.asarray(self).take(*args, **kwargs)

    features, demand = make_daily_cycle_dataset()
    splits = candidate_splits(features, 720, 255)
    instrumented_splits = splits._replace(cells=splits.cells.view(CountingArray))
    trees, _ = boost(
        instrumented_splits,
        demand,
        np.ones(720),
        BoostParams(5, 2, 0.1, 5),
        "huber",
        20,
    )
    assert CountingArray.gathered == len(trees) == 5


def test_leaf_weight_histograms_are_cached_across_trees(monkeypatch):
    histograms = []
    original_left_of_splits = boosting._left_of_splits

    def spy_left_of_splits(cells, amounts, column_of):
        histograms.append("weights" if (amounts == 1).all() else "residuals")
        return original_left_of_splits(cells, amounts, column_of)

    monkeypatch.setattr(boosting, "_left_of_splits", spy_left_of_splits)
    x = np.arange(300) % 3.0
    fit({"x": x}, 20_000 + 100 * x**2, BoostParams(10, 3, 0.1, 5))
    assert (histograms.count("residuals"), histograms.count("weights")) == (2 * 10, 2)


def test_leaf_cache_size_does_not_affect_trees(monkeypatch):
    rng = np.random.default_rng(5)
    features, demand = make_daily_cycle_dataset()
    features["gappy"] = np.where(rng.random(720) < 0.1, np.nan, rng.normal(size=720))
    label = demand + rng.normal(0, 200, 720)
    weight = rng.integers(1, 4, 720).astype(float)
    trees = fit(features, label, PARAMS, weight)
    for cache_size in (0, 7):
        monkeypatch.setattr(boosting, "REMEMBERED_LEAVES", cache_size)
        assert fit(features, label, PARAMS, weight) == trees


def test_assigns_rows_correctly_with_more_than_256_leaves():
    features = {"high": np.arange(400) // 20.0, "low": np.arange(400) % 20.0}
    label = 20_000 + np.arange(400.0)
    trees = fit(features, label, BoostParams(1, 400, 1.0, 1), loss="squared")
    assert predict(trees, features) == pytest.approx(label)


def test_split_masks_are_cached_across_search_trials(monkeypatch):
    packed_masks, original_packbits = [], np.packbits

    def spy_packbits(goes_left, **kwargs):
        packed_masks.append(goes_left)
        return original_packbits(goes_left, **kwargs)

    monkeypatch.setattr(np, "packbits", spy_packbits)
    features, demand = make_daily_cycle_dataset()
    splits = candidate_splits(features, 480, 255)
    used_splits = set()
    for learning_rate in (0.05, 0.1, 0.2):
        trees, _ = boost(
            splits,
            demand,
            np.ones(720),
            BoostParams(5, 8, learning_rate, 5),
            "huber",
            20,
        )
        used_splits |= {split for tree in trees for _, split in tree.steps}
    assert len(packed_masks) == len(used_splits)


@pytest.mark.parametrize(("outlier", "threshold"), [(0, 2.0), (9, 6.0)])
def test_split_allows_exactly_minimum_child_weight_on_either_side(outlier, threshold):
    x = np.arange(10.0)
    [[root, *_]] = fit(
        {"x": x},
        100.0 * (x == outlier),
        BoostParams(1, 2, 1.0, 6),
        np.full(10, 2.0),
        "squared",
    )
    assert root["threshold"] == threshold
