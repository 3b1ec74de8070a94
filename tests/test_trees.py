"""Test the tree learners against simple recursive reference implementations."""

from functools import partial

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    collect_column,
    make_matrix,
    make_noisy_binary_data,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
)
from wardlens.learn import passes, trees
from wardlens.learn.base import fit_all, score_all, sigmoid
from wardlens.learn.boosting import AdaBoost, GradientBoosting
from wardlens.learn.forest import RandomForest
from wardlens.learn.saving import SavedModel
from wardlens.plans.features_sql import FEATURE_DICTIONARY, LABELLED_FEATURE_MATRIX
from wardlens.plans.models import adaboost_rounds
from wardlens.plans.training import train_without_selection


def grow(splits, mask, depth, cost_fn, min_gain):
    """Grow a greedy tree over boolean columns and return its root split and leaf row masks."""
    gains = np.full(splits.shape[1], -np.inf)
    for split in range(splits.shape[1] if depth else 0):
        children = mask & splits[:, split], mask & ~splits[:, split]
        if children[0].any() and children[1].any():
            gains[split] = cost_fn(mask) - cost_fn(children[0]) - cost_fn(children[1])
    if gains.max() < min_gain:
        return None, [mask]
    best_split = int(np.argmax(gains >= gains.max() - 1e-12))
    children = mask & splits[:, best_split], mask & ~splits[:, best_split]
    (_, true_leaves), (_, false_leaves) = (
        grow(splits, child, depth - 1, cost_fn, min_gain) for child in children
    )
    return best_split, true_leaves + false_leaves


def reference_adaboost(features, labels, n_trees):
    weights = np.full(len(labels), 1 / len(labels))

    def gini_impurity(mask):
        total = weights[mask].sum()
        positive = weights[mask] @ labels[mask]
        return 2 * positive * (total - positive) / total

    for _ in range(n_trees):
        root, leaves = grow(
            features, np.ones(len(labels), bool), 2, gini_impurity, -1e-12
        )
        predicted = sum(
            leaf * (weights[leaf] @ (2 * labels[leaf] - 1) > 1e-12) for leaf in leaves
        )
        error = weights[predicted != labels].sum()
        tree_weight = 0.1 * np.log((1 - error) / error)
        yield root, error, tree_weight
        weights = weights * np.exp(tree_weight * (predicted != labels))
        weights /= weights.sum()


def reference_gradient_boosting(splits, labels, learner):
    class_counts = np.bincount(labels)
    weights = (
        class_counts.max() / class_counts[labels]
        if learner.balanced
        else np.ones(len(labels))
    )
    log_odds = np.full(len(labels), np.log(weights @ labels / (weights @ (1 - labels))))

    def compute_gradient_stats(mask):
        predicted = sigmoid(log_odds[mask])
        node_weights = weights[mask]
        return node_weights @ (labels[mask] - predicted), node_weights @ (
            predicted - predicted**2
        )

    def loss(mask):
        neg_gradient, hessian = compute_gradient_stats(mask)
        below_min_hessian = hessian < learner.min_leaf_hessian
        return (
            np.inf
            if below_min_hessian
            else -(neg_gradient**2) / (hessian + learner.l2) / 2
        )

    for _ in range(learner.n_trees):
        for leaf in grow(
            splits, np.ones(len(labels), bool), learner.depth, loss, 1e-12
        )[1]:
            neg_gradient, hessian = compute_gradient_stats(leaf)
            log_odds[leaf] += (
                learner.learning_rate * neg_gradient / (hessian + learner.l2)
            )
    return sigmoid(log_odds)


def fit_and_score(learners, train, test=None):
    models = fit_all(learners, train)
    return collect_column(
        score_all([models[learner] for learner in learners], test or train), "scores"
    ).T


def test_adaboost_trace_matches_reference(spark, awkward_dir):
    feature_keys = [
        row[:2] for row in collect_sorted_rows(run_sql(FEATURE_DICTIONARY, awkward_dir))
    ]
    persons = collect_sorted_rows(run_sql(LABELLED_FEATURE_MATRIX, awkward_dir))
    features = np.array([np.isin(range(width), ids) for _, _, width, ids in persons])
    trace = reference_adaboost(
        features, np.array([person[1] for person in persons]), 100
    )
    expected = [
        (n, *feature_keys[root], *metrics)
        for n, (root, *metrics) in enumerate(trace, start=1)
    ]
    assert_same_rows(collect_sorted_rows(adaboost_rounds(spark, awkward_dir)), expected)


def test_adaboost_stops_early_on_perfect_or_chance_level_tree(spark):
    xor_features = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], bool)
    matrix = make_matrix(spark, xor_features, [0, 1, 1, 0])
    perfect_model, chance_model = fit_all(
        [AdaBoost(depth=2), AdaBoost(depth=1)], matrix
    ).values()
    assert (len(perfect_model.trees), perfect_model.errors, chance_model.trees) == (
        1,
        [],
        [],
    )
    assert list(collect_column(perfect_model.score(matrix)) > 0.5) == [
        False,
        True,
        True,
        False,
    ]


def test_gradient_boosting_on_signed_values_matches_reference(spark):
    rng = np.random.default_rng(4)
    values = rng.choice([-2.5, -1.0, 0.0, 0.0, 0.25, 1.0, 1900.0], (240, 4))
    labels = (
        (values[:, 0] < -1) | (values[:, 1] > 0.5) ^ (rng.random(240) < 0.2)
    ).astype(int)
    thresholds = [(1, 0.25), (1, 1.0), (1, 1900.0), (-1, 1.0), (-1, 2.5)]
    splits = np.column_stack(
        [
            sign * column >= magnitude
            for column in values.T
            for sign, magnitude in thresholds
        ]
    )
    learners = [
        GradientBoosting(6, 3, 0.3, l2=5),
        GradientBoosting(4, 3, 0.3, l2=5),
        GradientBoosting(6, 2, 0.5, balanced=True),
    ]
    for learner, scores in zip(
        learners, fit_and_score(learners, make_matrix(spark, values, labels))
    ):
        assert scores == pytest.approx(
            reference_gradient_boosting(splits, labels, learner)
        )


def test_model_trained_without_selection_matches_adaboost_trace(
    spark, awkward_dir, tmp_path
):
    train_without_selection(spark, awkward_dir, str(tmp_path))
    model = SavedModel.load(spark, str(tmp_path)).model
    saved_rounds = [
        (error, abs(tree.values[0])) for error, tree in zip(model.errors, model.trees)
    ]
    assert_same_rows(
        saved_rounds,
        [row[3:] for row in collect_sorted_rows(adaboost_rounds(spark, awkward_dir))],
    )


def test_only_numeric_columns_are_binned_using_max_bins(spark):
    matrix = make_matrix(spark, *make_noisy_binary_data(400, width=4)).append(
        ["1 + person_id"]
    )
    coarse, fine = (GradientBoosting(1, max_bins=max_bins) for max_bins in (4, 200))
    for learner, model in fit_all([coarse, fine], matrix).items():
        assert list(np.bincount(model.tests.columns)) == [1, 1, 1, 1, learner.max_bins]


def test_large_fit_uses_multiple_partitions_and_matches_reference(spark, monkeypatch):
    features, labels = make_noisy_binary_data(80_000, width=40)
    original_run_pass = passes._run_pass
    partition_counts = []

    def run_pass_spy(rdd, steps, backlog):
        partition_counts.append(rdd.getNumPartitions())
        return original_run_pass(rdd, steps, backlog)

    monkeypatch.setattr(passes, "_run_pass", run_pass_spy)
    learner = GradientBoosting(2, 2, 0.5)
    (scores,) = fit_and_score([learner], make_matrix(spark, features, labels))
    assert np.allclose(scores, reference_gradient_boosting(features, labels, learner))
    assert len(partition_counts) == 4 and min(partition_counts) > 1


def test_models_are_unaffected_by_block_size_and_cache_eviction(spark, monkeypatch):
    matrix = make_matrix(spark, *make_noisy_binary_data(500))
    learners = [
        GradientBoosting(4, 3, feature_share=0.5),
        AdaBoost(7),
        RandomForest(4, depth=5),
    ]
    expected = fit_and_score(learners, matrix)

    monkeypatch.setattr(
        trees, "run_passes", partial(passes.run_passes, block_entries=400)
    )
    overrides = {
        "SUMS_PER_REDUCER": 2,
        "PASSES_PER_CACHE": 2,
        "PASSES_PER_CHECKPOINT": 4,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(passes, name, value)
    original_catch_up = passes._catch_up

    def catch_up_and_unpersist(blocks, *args):
        return original_catch_up(blocks.unpersist(True), *args).unpersist(True)

    monkeypatch.setattr(passes, "_catch_up", catch_up_and_unpersist)
    assert fit_and_score(learners, matrix) == pytest.approx(expected)


def test_forest_is_calibrated_and_tree_size_is_bounded(spark):
    features, labels = make_noisy_binary_data(3000)
    model = RandomForest(30, 20, max_tree_rows=300).fit(
        make_matrix(spark, features[:1500], labels)
    )
    scores = collect_column(model.score(make_matrix(spark, features[1500:])))
    assert pairwise_auc(labels[1500:], scores) > 0.85
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.03)
    assert max(len(tree.values) for tree in model.trees) <= 50
    assert len({tuple(tree.tests) for tree in model.trees}) == 30
    assert sum(model.importances().values()) == pytest.approx(1)


def test_forest_splits_on_rare_predictive_feature(spark):
    rng = np.random.default_rng(0)
    features = rng.random((50_000, 100)) < np.repeat([0.5, 0.0], [3, 97])
    features[np.arange(100, 196), np.arange(3, 99)] = features[:25, 99] = True
    labels = (features[:, 99] | (rng.random(50_000) < 0.02)).astype(int)
    model = RandomForest(8, min_leaf_rows=2).fit(make_matrix(spark, features, labels))
    assert all(99 in model.tests.columns[tree.tests] for tree in model.trees)
    assert collect_column(model.score(make_matrix(spark, features[:25]))).mean() > 0.7


def test_learners_handle_single_class_and_empty_features(spark):
    learners = [GradientBoosting(3), AdaBoost(3), RandomForest(3, depth=3)]
    assert (
        fit_and_score(learners, make_matrix(spark, np.eye(9, dtype=bool), [0] * 9))
        < 0.5
    ).all()
    for scores in fit_and_score(
        learners, make_matrix(spark, np.zeros((9, 2)), [0, 1, 1] * 3)
    ):
        assert len(set(scores)) == 1 and 0 <= scores[0] <= 1
