"""Task closures include only the model data needed for scoring."""

import pickle

from pyspark import cloudpickle

from tests.support import (
    collect_column,
    make_matrix,
    make_noisy_binary_data,
    pairwise_auc,
)
from wardlens.learn import trees
from wardlens.learn.base import per_row
from wardlens.learn.forest import RandomForest


def test_forest_scoring_closure_excludes_training_statistics(spark, monkeypatch):
    features, labels = make_noisy_binary_data(3000)
    matrix = make_matrix(spark, features, labels)
    closure_sizes = []
    model = RandomForest(8, min_leaf_rows=1).fit(matrix)

    def per_row_spy(matrix, score_fn):
        closure_sizes.append(len(cloudpickle.dumps(score_fn)))
        return per_row(matrix, score_fn)

    monkeypatch.setattr(trees, "per_row", per_row_spy)
    assert pairwise_auc(labels, collect_column(model.score(matrix))) > 0.9
    assert closure_sizes[0] < len(pickle.dumps(model)) / 2
    assert all(len(tree.gains) == len(tree.tests) for tree in model.trees)
