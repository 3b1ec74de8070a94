"""Tests that fitting many candidate models on a small training set keeps all cores utilised."""

from pyspark import TaskContext

from tests.support import make_matrix, make_noisy_binary_data
from wardlens.learn.passes import run_passes


def test_each_fit_runs_in_its_own_task(spark):
    class CompletedFit:
        def step(self, number):
            return None

        def result(self):
            return TaskContext.get().partitionId()

    fits = [CompletedFit() for _ in range(5 * spark.sparkContext.defaultParallelism)]
    assert run_passes(make_matrix(spark, *make_noisy_binary_data(20)), fits) == list(
        range(len(fits))
    )
