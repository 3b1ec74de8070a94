"""Tests for the per-block, per-reducer and per-leaf cost of wide levels in deep trees."""

from functools import partial

import pytest
from pyspark import RDD

from tests.support import make_matrix, make_noisy_binary_data
from wardlens.learn import passes, trees
from wardlens.learn.boosting import GradientBoosting
from wardlens.learn.splits import SplitRule

LEARNER = GradientBoosting(1, 10)


@pytest.fixture(scope="module")
def fitted(spark):
    matrix = make_matrix(spark, *make_noisy_binary_data(600, width=30))
    return matrix, LEARNER.fit(matrix).trees


@pytest.fixture(autouse=True)
def several_blocks_per_task(monkeypatch, fitted):
    monkeypatch.setattr(
        trees, "run_passes", partial(passes.run_passes, block_entries=100)
    )


def test_unsplittable_leaf_is_not_searched_again(fitted, monkeypatch):
    matrix, expected = fitted
    original_best = SplitRule.best
    searched_leaf_counts = []

    def spy_best(rule, sums, choice):
        searched_leaf_counts.append(len(sums))
        return original_best(rule, sums, choice)

    monkeypatch.setattr(SplitRule, "best", spy_best)
    assert LEARNER.fit(matrix).trees == expected
    assert 0 < sum(searched_leaf_counts) <= 1 + 2 * len(expected[0].tests)


def test_large_aggregates_of_single_model_are_reduced_on_all_cores(
    spark, fitted, monkeypatch
):
    matrix, expected = fitted
    original_reduce_by_key = RDD.reduceByKey
    reducer_counts = []

    def spy_reduce_by_key(rdd, func, n_reducers):
        reducer_counts.append(n_reducers)
        return original_reduce_by_key(rdd, func, n_reducers)

    monkeypatch.setattr(RDD, "reduceByKey", spy_reduce_by_key)
    monkeypatch.setattr(passes, "COLLECTED_BYTES", 0)
    monkeypatch.setattr(passes, "PIECE_BYTES", 1)
    assert LEARNER.fit(matrix).trees == expected
    assert set(reducer_counts) == {spark.sparkContext.defaultParallelism}
