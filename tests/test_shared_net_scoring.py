"""Scoring multiple neural nets uses a single Python worker per task."""

import numpy as np

from tests.support import collect_column, make_matrix, make_noisy_binary_data
from wardlens.learn.base import fit_all, score_all
from wardlens.learn.net import NeuralNet


def test_score_all_uses_one_arrow_eval_and_matches_individual_scores(spark, capsys):
    matrix = make_matrix(spark, *make_noisy_binary_data(60))
    nets = [
        NeuralNet(hidden_sizes, max_passes=3)
        for hidden_sizes in [(8, 4), (6,), (5, 4, 3)]
    ]
    models = list(fit_all(nets, matrix).values())
    scored = score_all(models, matrix)
    scored.rows.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    individual_scores = np.column_stack(
        [collect_column(model.score(matrix)) for model in models]
    )
    assert np.array_equal(collect_column(scored, "scores"), individual_scores)
