"""Tests for the vectorized random forest, including a comparison with a brute-force split search."""

import zlib

import numpy as np
import pytest

from shelfcast.models import trees
from shelfcast.models.trees import LEAF, Forest, train_forest


@pytest.fixture
def table():
    rng = np.random.default_rng(0)
    weekday = rng.integers(7, size=120)
    features = np.column_stack(
        [rng.normal(size=120), rng.integers(5, size=120), np.eye(7)[weekday]]
    )
    labels = (
        np.round(
            2
            * (
                features[:, 0] ** 2
                + features[:, 1]
                + 3 * (weekday > 4)
                + rng.random(120)
            )
        )
        / 2
    )
    return features, labels


def squared_error(labels: np.ndarray, right_mask: np.ndarray) -> float:
    return sum(
        child.var() * len(child) for child in (labels[right_mask], labels[~right_mask])
    )


def test_splits_are_optimal_and_leaves_are_pure(table):
    features, labels = table
    rng = np.random.default_rng(1)
    samples = trees._BootstrapSamples(
        trees._TrainingTable(features, labels, 1.0, rng), 3, rng
    )
    forest = Forest(*map(np.concatenate, zip(*samples.levels(None, None))))
    weights = samples.table.weight(samples.amount)
    queue = [
        samples.row[samples.tree == tree].repeat(weights[samples.tree == tree])
        for tree in range(3)
    ]
    assert [len(rows) for rows in queue] == [120] * 3
    for feature_idx, value, rows in zip(*forest, queue, strict=True):
        if feature_idx == LEAF:
            assert set(labels[rows]) == {value}
            continue
        splits = [
            column > threshold
            for column in features[rows].T
            for threshold in np.unique(column)[:-1]
        ]
        right_mask = features[rows, feature_idx] > value
        parent_error = labels[rows].var() * len(rows)
        best_gain = parent_error - min(
            squared_error(labels[rows], split) for split in splits
        )
        assert parent_error - squared_error(labels[rows], right_mask) == pytest.approx(
            best_gain, rel=1e-3
        )
        queue += [rows[~right_mask], rows[right_mask]]


@pytest.mark.parametrize("feature_share", [1.0, 0.5])
def test_pruning_unused_branches_preserves_predictions(table, feature_share):
    features, labels = table
    test_features = features[100:]
    params = {"trees": 30, "seed": 475, "feature_share": feature_share}
    full = train_forest(features[:100], labels[:100], **params)
    pruned = train_forest(
        features[:100], labels[:100], only_for=test_features, **params
    )
    assert len(pruned.value) < len(full.value)
    assert np.array_equal(pruned.predict(test_features), full.predict(test_features))
    assert np.array_equal(
        Forest.from_bytes(full.to_bytes()).predict(test_features),
        full.predict(test_features),
    )
    assert (
        np.abs(full.predict(test_features) - labels[100:]).mean()
        < 0.5 * np.abs(labels - labels.mean()).mean()
    )


def test_split_search_memory_grows_sublinearly_with_tree_count(table):
    rng = np.random.default_rng(1)
    small, large = (
        trees._BootstrapSamples(trees._TrainingTable(*table, 1.0, rng), count, rng)
        for count in (10, 200)
    )
    assert large.value_at.nbytes + large.amount_at.nbytes < 3 * (
        small.value_at.nbytes + small.amount_at.nbytes
    )


def test_feature_share_limits_features_sampled_per_split():
    features = np.random.default_rng(2).normal(size=(50, 8))
    forest = train_forest(
        features, 1.0 * (features[:, 3] > 0), trees=400, seed=1, feature_share=0.5
    )
    assert np.mean(forest.feature[:400] == 3) == pytest.approx(0.5, abs=0.08)


def test_trains_trees_in_batches_for_long_series():
    features = np.random.default_rng(3).integers(10, size=(25_000, 2)).astype(float)
    forest = train_forest(features, features @ [1, 10], trees=7, seed=1)
    assert np.array_equal(forest.predict(features[:50]), features[:50] @ [1, 10])


def test_serializes_with_zstd_and_loads_legacy_zlib_format(table):
    forest = train_forest(*table, trees=5, seed=1)
    legacy_payload = zlib.compress(
        forest.value.astype("<f8").tobytes() + forest.feature.astype("<i2").tobytes()
    )
    assert forest.to_bytes()[:4] == bytes.fromhex("28b52ffd")
    for payload in (forest.to_bytes(), legacy_payload):
        assert all(map(np.array_equal, Forest.from_bytes(payload), forest))


def test_max_depth_limits_tree_size(table):
    assert len(train_forest(*table, trees=5, seed=1, max_depth=2).value) == 5 * 7


@pytest.mark.parametrize(
    "labels", [[4.0], [0.1] * 9, [-1e300, 1e300, 3.0], [0.1, 0.2, 0.7]]
)
def test_prediction_is_within_label_range_for_constant_features(labels):
    features = np.tile([np.nan, 1.0, 2.5], (len(labels), 1))
    prediction = train_forest(features, np.array(labels), trees=100, seed=1).predict(
        features[:1]
    )
    assert min(labels) <= prediction[0] <= max(labels)


def test_rejects_infinite_feature_values(table):
    features, labels = table
    features[3, 0] = np.inf
    with pytest.raises(ValueError, match="infinite"):
        train_forest(features, labels, trees=2, seed=1)
