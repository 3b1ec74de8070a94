"""Each task searches a whole bundle of cells to limit the rows and matches shuffled."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, cosine_similarities, collect_sorted_rows
from tests.test_neighbours import brute_force_neighbours, make_clustered_vectors, table
from wardlens.functions.sparse import to_list_array
from wardlens.operators import neighbours
from wardlens.operators.similarity import CosineSpace, EuclideanSpace
from wardlens.session import create_local_dataframe


@pytest.fixture
def bundles_of_several_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_CELL", 20)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)


@pytest.mark.usefixtures("bundles_of_several_cells")
def test_few_bundles_need_two_cogroups_and_one_ranking_window(spark, monkeypatch):
    plans, materialize = [], neighbours.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(neighbours, "materialize", materialize_spy)
    queries = make_clustered_vectors(50, 1)
    base = make_clustered_vectors(800, 2)
    result_df = neighbours.nearest_neighbours(
        table(spark, queries), table(spark, base), 5
    )
    assert_same_rows(
        collect_sorted_rows(materialize_spy(result_df)),
        brute_force_neighbours(queries, base, 5),
    )
    plan_lines = "".join(plans).splitlines()
    assert sum("FlatMapCoGroupsInArrow" in line for line in plan_lines) == 2
    assert (
        sum("Window [" in line and "neighbour_rank" in line for line in plan_lines) == 1
    )


def test_tile_keeps_top_k_per_query_across_cells():
    queries = make_clustered_vectors(20, 1)
    base = make_clustered_vectors(90, 2)
    base[::4] = queries[0]
    query_table = pa.table(
        {"id": range(20), "vector": to_list_array(queries), "floor": [-np.inf] * 20}
    )
    ids = np.arange(90)
    base_table = pa.table(
        {"id": ids, "vector": to_list_array(base), "value": ids / 2, "cell": -ids % 7}
    )
    tile = neighbours._SearchTile(
        neighbours._TopKSelector(4, 9), CosineSpace, query_table, base_table
    )
    tile.visit(pa.array([list(range(7))] * 20, pa.list_(pa.int32())))
    assert_same_rows(
        collect_sorted_rows(tile.matches()), brute_force_neighbours(queries, base, 4)
    )


def test_cell_ordering_keeps_nearby_cells_contiguous():
    rng = np.random.default_rng(0)
    groups = rng.permutation(np.repeat(np.arange(4), 8))
    corners = np.array([[0, 0], [0, 30], [90, 0], [90, 30]])
    order = EuclideanSpace(
        corners[groups] + rng.normal(size=(32, 2))
    ).cells_by_nearness()
    assert sorted(order) == list(range(32))
    assert np.count_nonzero(np.diff(groups[order])) == 3


def test_bundle_is_split_only_as_needed_for_workload_and_size():
    max_rows = neighbours.TILE_ROWS
    assert neighbours._compute_tile_splits(14_000, 7_000, 10_000) == (1, 1)
    assert neighbours._compute_tile_splits(60_000, 7_000, 10_000) == (4, 1)
    assert neighbours._compute_tile_splits(5_000, 60_000, 10_000) == (1, 3)
    assert neighbours._compute_tile_splits(
        max_rows + 1, 2 * max_rows + 1, max_rows
    ) == (2, 3)


@pytest.mark.usefixtures("bundles_of_several_cells")
def test_queries_with_duplicate_or_null_ids_share_neighbours(spark):
    queries = make_clustered_vectors(40, 1)
    base = make_clustered_vectors(300, 2)
    ids = [None if row % 10 == 0 else row % 15 for row in range(40)]
    queries[16], base[200:] = queries[1], base[:100]
    schema = "id BIGINT, vector ARRAY<DOUBLE>, value DOUBLE"
    query_df = create_local_dataframe(spark, zip(ids, queries.tolist()), schema).drop(
        "value"
    )
    base_df = create_local_dataframe(
        spark, zip(np.arange(300) % 200, base.tolist()), schema
    )
    candidates_by_query = defaultdict(list)
    for query, row in zip(ids, cosine_similarities(queries, base)):
        candidates_by_query[query] += [
            (-round(cosine, 9), i % 200, cosine) for i, cosine in enumerate(row)
        ]
    expected = [
        (query, neighbour, cosine, None, rank)
        for query, candidates in candidates_by_query.items()
        for rank, (_, neighbour, cosine) in enumerate(sorted(candidates)[:5], start=1)
    ]
    result_df = neighbours.nearest_neighbours(query_df, base_df, 5)
    assert_same_rows(
        collect_sorted_rows(result_df),
        collect_sorted_rows(
            create_local_dataframe(spark, expected, result_df.schema.toDDL())
        ),
    )


@pytest.mark.usefixtures("bundles_of_several_cells")
def test_empty_queries_return_no_neighbours(spark):
    base_df = table(spark, make_clustered_vectors(100, 2))
    assert (
        collect_sorted_rows(
            neighbours.nearest_neighbours(base_df.where("id < 0"), base_df, 5)
        )
        == []
    )
