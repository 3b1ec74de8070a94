from functools import partial

import numpy as np
import pytest

from tests.support import (
    collect_column,
    make_matrix,
    make_noisy_binary_data,
    pairwise_auc,
    true_log_odds,
)
from wardlens.functions.sampling import random_key
from wardlens.functions.sparse import SparseRows
from wardlens.learn import net, passes
from wardlens.learn.base import fit_all
from wardlens.learn.net import NeuralNet


def mean_loss(weights, biases, inputs, labels):
    for depth, (weight, bias) in enumerate(zip(weights[:-1], biases)):
        pre_activation = inputs @ weight + bias
        inputs = np.maximum(
            pre_activation, pre_activation * net.LEAKY_SLOPE * (depth == 0)
        )
    logits = inputs @ weights[-1] + biases[-1]
    return np.mean(np.logaddexp(*logits.T) - logits[np.arange(len(labels)), labels])


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    inputs = np.round(rng.normal(size=(20, 4)) * (rng.random((20, 4)) < 0.7) * 8) / 8
    labels = rng.integers(0, 2, 20)
    learner = NeuralNet((5, 4, 3), leaky=True)
    initial_model = net._initialize_model(learner, 4, np.arange(4), (10, 10))
    rows = SparseRows(np.arange(21) * 4, np.tile(np.arange(4), 20), inputs.ravel())
    step = net._NetFit(learner, initial_model, validation_limits=(0, 0)).step(1)
    _, gradient = step.conclude(
        step.measure(passes.Block(rows, labels, np.zeros(20, "u8")), 0)
    )

    weights = [np.float64(weight) for weight in initial_model.weights]
    loss = mean_loss(weights, initial_model.biases, inputs, labels)
    for weight, gradient_sum in zip(weights, gradient.weights):
        for index in np.ndindex(weight.shape):
            weight[index] += 1e-7
            numerical_gradient = (
                mean_loss(weights, initial_model.biases, inputs, labels) - loss
            ) / 1e-7
            weight[index] -= 1e-7
            assert gradient_sum[index] / 20 == pytest.approx(
                numerical_gradient, abs=1e-4
            )


def test_validation_rows_are_stratified(spark):
    labels = np.array([0, 0, 0, 1, 0] * 20)
    matrix = make_matrix(spark, np.ones((100, 1), bool), labels)
    draws = collect_column(
        matrix.with_column("draw", random_key(matrix.keys, passes.ROW_HASH_SEED)),
        "draw",
    )
    is_validation = draws < np.take(
        net._compute_validation_thresholds(matrix, (80, 20), 0.3), labels
    )
    assert list(np.bincount(labels[is_validation])) == [24, 6]


def test_early_stopping_keeps_best_weights():
    learner = NeuralNet((2,), patience=3)
    initial_model = net._initialize_model(learner, 1, np.arange(1), (1, 1))
    fit = net._NetFit(learner, initial_model, (0, 0))
    evaluated_models = []
    for pass_number, loss in enumerate([0.9, 0.5, 0.6, 0.5, 0.7], start=1):
        evaluated_models.append(fit.step(pass_number).model)
        fit.apply((loss, initial_model))
    assert fit.step(6) is None and fit.best is evaluated_models[1]


def test_training_is_independent_of_partition_count(spark, monkeypatch):
    matrix = make_matrix(spark, *make_noisy_binary_data(1000))
    learner = NeuralNet((20, 10, 10), dropout=0.2, max_passes=15)
    single_partition_scores = collect_column(learner.fit(matrix).score(matrix))
    monkeypatch.setattr(
        net, "run_passes", partial(passes.run_passes, block_entries=2000)
    )
    assert collect_column(learner.fit(matrix).score(matrix)) == pytest.approx(
        single_partition_scores, abs=1e-6
    )
    assert single_partition_scores.std() > 0.1


def test_nets_approach_bayes_optimal_auc(spark):
    features, labels = make_noisy_binary_data(9000)
    optimal_auc = pairwise_auc(labels[3000:], true_log_odds(features[3000:]))
    learners = [NeuralNet(), NeuralNet((20, 20, 10, 10), dropout=0.2)]
    for model in fit_all(
        learners, make_matrix(spark, features[:3000], labels)
    ).values():
        scores = collect_column(model.score(make_matrix(spark, features[3000:])))
        assert pairwise_auc(labels[3000:], scores) > optimal_auc - 0.01


def test_embeddings_ignore_unseen_features_and_determine_score(spark):
    features, labels = make_noisy_binary_data(600)
    features[:, -1] = False
    model = NeuralNet(max_passes=8).fit(make_matrix(spark, features, labels))
    with_unseen_feature = features[::-1] | (np.arange(12) == 11)
    embedded = model.embed(
        make_matrix(spark, np.vstack([features, with_unseen_feature]))
    )
    embeddings = collect_column(embedded, "embedding")
    scores = collect_column(embedded, "net_score")
    assert embeddings.shape == (1200, 10) and embeddings.min() >= 0
    assert (embeddings == embeddings[::-1]).all() and (scores == scores[::-1]).all()
    design = np.column_stack([embeddings, np.ones(1200)])
    log_odds = np.log(scores / (1 - scores))
    assert design @ np.linalg.lstsq(design, log_odds)[0] == pytest.approx(
        log_odds, abs=1e-8
    )
