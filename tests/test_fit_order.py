"""Tests that learners block only on their own dependencies."""

import threading

from tests.support import make_matrix, make_noisy_binary_data
from wardlens.learn import trees
from wardlens.learn.base import Learner, fit_all
from wardlens.learn.boosting import GradientBoosting
from wardlens.learn.composite import Stack
from wardlens.learn.forest import RandomForest
from wardlens.learn.passes import run_passes


def test_forest_stack_is_fitted_concurrently_with_boosting(spark, monkeypatch):
    stack_fitted = threading.Event()

    class StubMetaLearner(Learner):
        def fit_on(self, matrix, parts):
            stack_fitted.set()

    def run_passes_after_stack(*args):
        assert stack_fitted.wait(90)
        return run_passes(*args)

    monkeypatch.setattr(trees, "run_passes", run_passes_after_stack)
    boosting = GradientBoosting(2)
    forest = RandomForest(2)
    stack = Stack((forest,), StubMetaLearner())
    models = fit_all(
        [boosting, stack], make_matrix(spark, *make_noisy_binary_data(200))
    )
    assert len(models[boosting].trees) == 2 and models[stack].bases == [models[forest]]
