"""Compare nearest-neighbour search over many cells and tiles with brute-force search."""

import numpy as np
import pytest

from tests.support import assert_same_rows, cosine_similarities, collect_sorted_rows
from wardlens.functions.sparse import to_list_array
from wardlens.operators import neighbours
from wardlens.operators.similarity import METRICS, CosineSpace, SetSizeSpace
from wardlens.session import create_local_dataframe


@pytest.fixture(autouse=True)
def small_cells(monkeypatch):
    sizes = {
        "ROWS_PER_CELL": 40,
        "ROWS_PER_PROBED_CELL": 40,
        "TILE_ROWS": 45,
        "PROBE_GROWTH": 2,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(neighbours, name, size)


def make_clustered_vectors(n_rows, seed):
    centres = np.random.default_rng(0).normal(size=(6, 5))
    rng = np.random.default_rng(seed)
    return centres[rng.integers(0, 6, n_rows)] + 0.4 * rng.normal(size=(n_rows, 5))


def table(spark, vectors):
    if vectors.dtype == bool:
        element_type, vector_lists = "INT", [
            np.flatnonzero(row).tolist() for row in vectors
        ]
    else:
        element_type, vector_lists = "DOUBLE", vectors.tolist()
    rows = ((i, vector, i / 2) for i, vector in enumerate(vector_lists))
    return create_local_dataframe(
        spark, rows, f"id BIGINT, vector ARRAY<{element_type}>, value DOUBLE"
    )


def similarities(queries, base, metric):
    if metric == "cosine":
        return cosine_similarities(queries, base)
    return -np.linalg.norm(
        queries[:, None] - base, {"manhattan": 1, "euclidean": 2}[metric], axis=2
    )


def brute_force_neighbours(queries, base, k, metric="cosine"):
    return sorted(
        (query, int(neighbour), row[neighbour], neighbour / 2, rank)
        for query, row in enumerate(similarities(queries, base, metric))
        for rank, neighbour in enumerate(
            np.argsort(-row.round(9), kind="stable")[:k], start=1
        )
    )


@pytest.mark.parametrize(
    ("k", "metric"), [(60, "cosine"), *((5, name) for name in METRICS)]
)
def test_dense_search_is_exact_with_duplicate_scaled_and_zero_vectors(spark, k, metric):
    queries = make_clustered_vectors(70, 1)
    base = make_clustered_vectors(400, 2)
    base[::3] = queries[::3] = base[0]
    base[1], base[2], queries[1] = 8 * base[0], 0, 0
    query_df = table(spark, queries).drop("value")
    base_df = table(spark, base)
    result_df = neighbours.nearest_neighbours(query_df, base_df, k, METRICS[metric])
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_neighbours(queries, base, k, metric)
    )


def test_set_search_is_exact_with_feature_present_in_all_rows(spark):
    rng = np.random.default_rng(3)
    sets = rng.random((300, 200)) < rng.random((300, 1)) ** 2 * rng.random(200) ** 4
    sets[:, 0] = sets[0] = sets[100] = True
    queries, base = sets[:60], sets[60:]
    query_df = table(spark, queries).drop("value")
    base_df = table(spark, base)
    result_df = neighbours.nearest_neighbours(query_df, base_df, 7, SetSizeSpace)
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_neighbours(queries, base, 7)
    )


def test_search_skips_clustering_when_base_has_too_few_cells(spark, monkeypatch):
    monkeypatch.delattr(CosineSpace, "fit")
    queries = make_clustered_vectors(30, 1)
    base = make_clustered_vectors(120, 2)
    query_df = table(spark, queries).drop("value")
    base_df = table(spark, base)
    result_df = neighbours.nearest_neighbours(query_df, base_df, 5)
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_neighbours(queries, base, 5)
    )


def test_tile_search_is_exact_across_multiple_buffers(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUFFER_PAIRS", 300)
    queries = make_clustered_vectors(20, 1)
    base = make_clustered_vectors(90, 2)
    query_table = table(spark, queries).selectExpr("*", "-1D AS floor").toArrow()
    matches = neighbours._TopKSelector(4, 9).in_tile(
        CosineSpace, query_table, table(spark, base).toArrow()
    )
    assert_same_rows(
        collect_sorted_rows(matches),
        [match[:4] for match in brute_force_neighbours(queries, base, 4)],
    )


@pytest.mark.parametrize("metric", METRICS)
def test_cell_upper_bounds_hold_and_prune_most_cells(spark, metric):
    queries = make_clustered_vectors(100, 1)
    base = make_clustered_vectors(2000, 2)
    space = METRICS[metric].fit(table(spark, base), 12)
    cells = space.home(to_list_array(base))
    radii = np.zeros(12)
    np.maximum.at(radii, cells, space.radius(to_list_array(base)))
    bounds = space.bounds(to_list_array(queries), radii)[:, cells]
    exact_similarities = similarities(queries, base, metric)
    assert (exact_similarities <= bounds + 1e-9).all()
    assert (bounds >= np.sort(exact_similarities)[:, [-5]]).mean() < 0.3
