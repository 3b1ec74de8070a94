"""Tests that nearest-neighbour search over embeddings uses one Python worker per task."""

import numpy as np
import pytest

from tests.support import collect_column, make_matrix, make_noisy_binary_data
from wardlens.learn import composite
from wardlens.learn.net import NeuralNet
from wardlens.operators.neighbours import nearest_neighbours


def test_embeddings_are_materialised_before_search(spark, monkeypatch, capsys):
    def explain_and_search(queries, *args):
        queries.explain()
        return nearest_neighbours(queries, *args)

    monkeypatch.setattr(composite, "nearest_neighbours", explain_and_search)
    matrix = make_matrix(spark, *make_noisy_binary_data(60))
    model = composite.EmbeddingNeighbours(NeuralNet(max_passes=3), k=3).fit(matrix)
    scores = collect_column(model.score(matrix))
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "ArrowEvalPython" not in plan

    embedded = model.net.embed(matrix)
    vectors = collect_column(embedded, "embedding")
    net_scores = collect_column(embedded, "net_score")
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbour_indices = np.argsort(
        -(unit_vectors @ unit_vectors.T).round(composite.ROUNDING_DECIMALS),
        kind="stable",
    )[:, :3]
    assert scores == pytest.approx(net_scores[neighbour_indices].mean(axis=1))
