"""Tests that histogram subtraction matches a full scan at every tree level."""

import numpy as np
import pytest

from tests.support import make_matrix, make_noisy_binary_data
from wardlens.learn import boosting
from wardlens.learn.base import fit_all
from wardlens.learn.splits import quantize_for_exact_sum


def test_histogram_subtraction_builds_same_trees_as_full_scan(spark, monkeypatch):
    matrix = make_matrix(spark, *make_noisy_binary_data(600)).append(
        ["person_id % 9 - 4"]
    )
    learners = [
        boosting.AdaBoost(6, 5),
        boosting.GradientBoosting(6, 5, feature_share=0.5),
    ]
    subtraction_models = fit_all(learners, matrix)
    monkeypatch.setattr(boosting, "KEPT_SUMS", 0)
    for learner, model in fit_all(learners, matrix).items():
        assert (
            len(model.trees) == 6 and model.trees == subtraction_models[learner].trees
        )


def test_quantized_sums_are_order_independent():
    weights = np.random.default_rng(0).dirichlet(np.ones(100_000)) * (1 + 1j)
    quantized = quantize_for_exact_sum(weights, 1.0)
    assert np.cumsum(quantized)[-1] == np.cumsum(quantized[::-1])[-1] == quantized.sum()
    assert quantized.sum() == pytest.approx(1 + 1j, abs=1e-12)
