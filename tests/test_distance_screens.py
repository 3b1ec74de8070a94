"""Tests that lower-bound pruning skips most distance computations without losing neighbours."""

import numpy as np
import pytest

from wardlens.functions.sparse import to_list_array
from wardlens.operators.similarity import EuclideanSpace, ManhattanSpace


@pytest.mark.parametrize("kind", [EuclideanSpace, ManhattanSpace])
@pytest.mark.parametrize(
    ("scale", "offset", "share"), [(1, 0, 0.1), (1e-7, 0, 0.1), (1, 1e9, 1)]
)
def test_pruning_keeps_nearest_neighbours_despite_outliers(kind, scale, offset, share):
    points = np.random.default_rng(0).normal(size=(2050, 12)).round(1) * scale + offset
    points[[0, 60], 3] = 1e30
    queries, base = points[:50], points[50:]
    exact_distances = np.linalg.norm(queries[:, None] - base, kind.ORDER, axis=2)
    kth_distances = np.sort(exact_distances)[:, 4]
    for min_similarities in (np.full(50, -np.inf), -kth_distances):
        query_indices, base_indices, similarities = kind.finder(
            to_list_array(base), 5, 2e-9
        )(to_list_array(queries), min_similarities)
        assert set(zip(*np.nonzero(exact_distances <= kth_distances[:, None]))) <= set(
            zip(query_indices, base_indices)
        )
        np.testing.assert_allclose(
            -similarities, exact_distances[query_indices, base_indices], rtol=1e-12
        )
        assert len(query_indices) <= share * exact_distances.size
