"""Test sparse matrix products against their dense equivalents."""

import tracemalloc

import numpy as np
import pytest

from wardlens.functions.sparse import SparseRows
from wardlens.learn import net
from wardlens.learn.passes import Block


@pytest.mark.parametrize("share", [0, 0.03, 0.9])
@pytest.mark.parametrize("binary", [True, False])
def test_sparse_products_match_dense_products(share, binary):
    rng = np.random.default_rng(0)
    dense = (rng.random((900, 60)) < share) * (
        1 if binary else rng.normal(size=(900, 60))
    )
    dense[[0, 7, -1]] = 0
    rows, columns = dense.nonzero()
    values = None if binary else dense[rows, columns]
    sparse = SparseRows(np.searchsorted(rows, np.arange(901)), columns, values)
    weights = rng.random((60, 200))
    gradients = rng.random((900, 200))
    accumulator = np.eye(60, 200)
    sparse.add_transposed_times(gradients, accumulator)
    np.testing.assert_allclose(sparse.times(weights), dense @ weights, atol=1e-12)
    np.testing.assert_allclose(
        accumulator, np.eye(60, 200) + dense.T @ gradients, atol=1e-12
    )


def test_neural_net_does_not_densify_sparse_rows():
    n_rows, width = 256, 25_600
    rows = SparseRows(np.arange(n_rows + 1) * 100, np.arange(width))
    learner = net.NeuralNet((4,))
    step = net._NetFit(
        learner, net._initialize_model(learner, width, rows.columns, (1, 1)), (0, 0)
    ).step(1)
    tracemalloc.start()
    step.measure(Block(rows, np.arange(n_rows) % 2, np.zeros(n_rows, "u8")), 0)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < n_rows * width
