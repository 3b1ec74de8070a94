"""Logistic regression candidates converge in few iterations, even with very rare features."""

import numpy as np
import pytest

from tests.support import make_matrix
from wardlens.learn.base import sigmoid
from wardlens.learn.spark_ml import add_feature_vectors
from wardlens.plans.studies import build_logistic_candidates


@pytest.mark.parametrize("penalty", [0.001, 0.1])
def test_rare_features_do_not_slow_convergence(spark, penalty):
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 100)) < np.geomspace(0.5, 5e-5, 100)
    features[:, -1] = True
    labels = (rng.logistic(size=20_000) < features @ rng.normal(size=100)).astype(int)
    train_df = add_feature_vectors(make_matrix(spark, features, labels).materialized())
    model = build_logistic_candidates()[f"logistic/{penalty}"].estimator.fit(train_df)
    weights = model.coefficients.toArray()
    scaled_residuals = (sigmoid(features @ weights + model.intercept) - labels) / len(
        labels
    )
    assert (
        np.abs(
            [scaled_residuals.sum(), *(scaled_residuals @ features + penalty * weights)]
        ).max()
        < 1e-6
    )
    assert model.summary.totalIterations < 50
