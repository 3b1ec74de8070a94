"""Test the cost of a distributed training pass and that its aggregation strategies agree."""

from functools import partial

import pytest
from pyspark import RDD

from tests.support import make_matrix, make_noisy_binary_data
from wardlens.learn import passes, trees
from wardlens.learn.boosting import AdaBoost

LEARNER = AdaBoost(2, 3)


@pytest.fixture(scope="module")
def fitted(spark):
    matrix = make_matrix(spark, *make_noisy_binary_data(300, width=30))
    return matrix, LEARNER.fit(matrix).trees


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch, fitted):
    monkeypatch.setattr(
        trees, "run_passes", partial(passes.run_passes, block_entries=100)
    )


@pytest.mark.parametrize("operation", ["zip", "reduceByKey"])
def test_small_aggregates_avoid_zip_and_shuffle(fitted, monkeypatch, operation):
    matrix, expected = fitted
    monkeypatch.delattr(RDD, operation)
    assert LEARNER.fit(matrix).trees == expected


@pytest.mark.parametrize("limit", ["COLLECTED_BYTES", "HELD_BYTES"])
def test_shuffling_large_aggregates_gives_same_result(fitted, monkeypatch, limit):
    matrix, expected = fitted
    monkeypatch.setattr(passes, limit, 0)
    monkeypatch.setattr(passes, "SUMS_PER_REDUCER", 2)
    assert LEARNER.fit(matrix).trees == expected
