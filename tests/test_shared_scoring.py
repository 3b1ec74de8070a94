"""Candidates with a common prefix of trees evaluate those trees only once when scoring."""

import numpy as np

from tests.support import collect_column, make_matrix, make_noisy_binary_data
from wardlens.functions.sparse import SparseRows
from wardlens.learn import trees
from wardlens.learn.base import fit_all, per_row, score_all
from wardlens.learn.boosting import AdaBoost


def test_shared_trees_are_traversed_once_and_scores_are_unchanged(spark, monkeypatch):
    matrix = make_matrix(spark, *make_noisy_binary_data(300))
    learners = [AdaBoost(3), AdaBoost(6), AdaBoost(4, learning_rate=0.5)]
    models = list(map(fit_all(learners, matrix).get, learners))
    individual_scores = np.column_stack(
        [collect_column(model.score(matrix)) for model in models]
    )
    score_fns = []
    traversals = []
    original_leaves = trees.LeafRouter.leaves

    def per_row_spy(matrix, score_fn):
        score_fns.append(score_fn)
        return per_row(matrix, score_fn)

    def leaves_spy(router, postings):
        traversals.append(router)
        return original_leaves(router, postings)

    monkeypatch.setattr(trees, "per_row", per_row_spy)
    assert (
        collect_column(score_all(models, matrix), "scores") == individual_scores
    ).all()
    monkeypatch.setattr(trees.LeafRouter, "leaves", leaves_spy)
    score_fns[0](SparseRows(np.array([0, 1]), np.array([0])))
    assert len(traversals) == 6 + 4
