"""Compare bitmap-based counts of shared features with brute-force pairwise results."""

import numpy as np
import pyarrow as pa
import pytest

from wardlens.functions.overlaps import BitmapIndex
from wardlens.operators import neighbours, similarity
from wardlens.operators.similarity import SetSizeSpace


def to_index_lists(mask):
    return pa.array([np.flatnonzero(row) for row in mask], pa.list_(pa.int32()))


@pytest.mark.parametrize("n_sets", [1, 64, 130])
def test_overlap_counts_are_exact_for_sets_of_any_size(n_sets):
    rng = np.random.default_rng(0)
    queries, base = (
        rng.random((n, 600)) < rng.random((n, 1)) ** 3 for n in (50, n_sets)
    )
    base[:, 0] = base[0] = queries[0] = True
    base[:, -1] = queries[1] = False
    expected = queries.astype(int) @ base.T
    overlaps = BitmapIndex.of(to_index_lists(base)).overlaps(to_index_lists(queries))
    for min_overlap in (np.zeros(50), np.arange(50), np.full(50, 5000)):
        rows, columns, counts = overlaps.pick(overlaps.at_least(min_overlap))
        np.testing.assert_equal(
            (rows, columns), np.nonzero(expected >= min_overlap[:, None])
        )
        np.testing.assert_equal(counts, expected[rows, columns])
    np.testing.assert_equal(
        overlaps.kth_largest(7), np.sort(expected)[:, -7] if n_sets > 7 else 0
    )


@pytest.mark.parametrize("floor", [-np.inf, 0.0, 0.3])
def test_bitmap_search_finds_same_neighbours_without_pairwise_similarities(
    monkeypatch, floor
):
    rng = np.random.default_rng(1)
    base = rng.random((2000, 100)).argsort() < rng.integers(10, 12, (2000, 1))
    queries = rng.random((80, 100)).argsort() < rng.integers(5, 60, (80, 1))
    query_table = pa.table(
        {"id": range(80), "vector": to_index_lists(queries), "floor": [floor] * 80}
    )
    base_table = pa.table(
        {"id": range(2000), "vector": to_index_lists(base), "value": np.zeros(2000)}
    )
    selector = neighbours._TopKSelector(7, neighbours.SIMILARITY_DECIMALS)
    with monkeypatch.context() as patch:
        patch.delattr(SetSizeSpace, "comparer")
        matches = selector.in_tile(SetSizeSpace, query_table, base_table)
    monkeypatch.setattr(similarity, "MAX_SET_BITS", 0)
    assert len(matches) and matches == selector.in_tile(
        SetSizeSpace, query_table, base_table
    )
