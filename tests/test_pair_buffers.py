"""Pair generation uses little memory beyond the shard itself."""

import tracemalloc

import numpy as np

from wardlens.functions.sparse import SparseRows
from wardlens.operators import cooccurrence


def test_generating_pairs_by_feature_range_bounds_peak_memory():
    features = np.arange(4_000_000, dtype=np.int32) % 1000
    records = SparseRows(np.arange(0, len(features) + 1, 2), features)
    tracemalloc.start()
    buffers = cooccurrence._generate_pairs(records, features >= 0, 100_000)
    pairs, counts = map(np.concatenate, zip(*cooccurrence._merge_pair_counts(buffers)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert list(pairs) == [a << 32 | a + 1 for a in range(0, 1000, 2)] and set(
        counts
    ) == {4000}
    assert peak_bytes < 3 * features.nbytes
