"""Tests that forests trained on per-tree samples match those trained with full scans."""

import numpy as np

from tests.support import make_matrix, make_noisy_binary_data
from wardlens.learn import forest, trees


def test_training_on_samples_builds_same_trees_without_full_scans(spark, monkeypatch):
    matrix = make_matrix(spark, *make_noisy_binary_data(1500)).append(
        ["person_id % 9 - 4"]
    )
    learner = forest.RandomForest(11, max_tree_rows=900)
    with monkeypatch.context() as patch:
        patch.delattr(trees, "run_passes")
        sampled_model = learner.fit(matrix)
    monkeypatch.setattr(forest, "SAMPLE_ENTRIES", 0)
    for tree, expected in zip(
        sampled_model.trees, learner.fit(matrix).trees, strict=True
    ):
        assert len(tree.tests) > 20
        np.testing.assert_equal(vars(tree), vars(expected))
