"""Tests that base vectors are not shuffled unnecessarily before being partitioned into tiles."""

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from tests.test_neighbours import brute_force_neighbours, table
from wardlens.operators import neighbours
from wardlens.operators.similarity import SetSizeSpace
from wardlens.session import create_local_dataframe

SCHEMA = "id BIGINT, vector ARRAY<INT>, value DOUBLE"


def make_random_sets(n_sets, seed):
    return np.random.default_rng(seed).random((n_sets, 60)) < 0.3


def test_only_hot_keys_are_shuffled_to_drop_excess_duplicates(spark, monkeypatch):
    shuffled_row_counts = []
    original_first_copies = neighbours._first_copies

    def spy_first_copies(df, k):
        shuffled_row_counts.append(df.count())
        return original_first_copies(df, k)

    monkeypatch.setattr(neighbours, "_first_copies", spy_first_copies)
    queries = make_random_sets(10, 1)
    base = make_random_sets(100, 2)
    base[::5], base[1:4] = queries[0], queries[1]
    result_df = neighbours.nearest_neighbours(
        table(spark, queries), table(spark, base), 3, SetSizeSpace
    )
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_neighbours(queries, base, 3)
    )
    assert shuffled_row_counts == [20]


@pytest.mark.parametrize("most_crowds", [2, 3])
def test_duplicate_limit_handles_edge_cases_with_and_without_broadcast(
    spark, monkeypatch, most_crowds
):
    monkeypatch.setattr(neighbours, "MAX_HOT_KEYS", most_crowds)
    # Null and empty vectors have the same hash, so they count as a single hot key.
    retained_rows = [
        (None, [1]),
        (2, [1]),
        (2, [7]),
        (2, [7]),
        (3, []),
        (4, None),
        (5, [3]),
        (6, [3]),
    ]
    excess_rows = [(2, [1]), (9, [1]), (8, []), (7, None), (10, [3])]
    base = create_local_dataframe(spark, excess_rows + retained_rows, SCHEMA)
    limited_df = neighbours._limit_duplicate_vectors(base, 2)
    expected = collect_sorted_rows(create_local_dataframe(spark, retained_rows, SCHEMA))
    assert (
        collect_sorted_rows(limited_df)
        == collect_sorted_rows(neighbours._first_copies(base, 2))
        == expected
    )
    plan = limited_df._jdf.queryExecution().executedPlan().toString()
    assert ("Broadcast" in plan) == (most_crowds == 3)


def test_empty_base_returns_no_neighbours(spark):
    queries = table(spark, make_random_sets(3, 1))
    base = create_local_dataframe(spark, [], SCHEMA)
    assert (
        collect_sorted_rows(
            neighbours.nearest_neighbours(queries, base, 3, SetSizeSpace)
        )
        == []
    )


@pytest.mark.parametrize(("n_partitions", "n_spreads"), [(10, 0), (1, 1)])
def test_base_is_repartitioned_only_when_partitions_are_large(
    spark, monkeypatch, n_partitions, n_spreads
):
    monkeypatch.setattr(neighbours, "SENT_ROWS", 40)
    queries = make_random_sets(10, 1)
    base = make_random_sets(100, 2)
    base_df = table(spark, base).repartition(n_partitions, "value")
    result_df = neighbours.nearest_neighbours(
        table(spark, queries), base_df, 3, SetSizeSpace
    )
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_neighbours(queries, base, 3)
    )
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    _, cogroup_input_plan = plan.split("FlatMapCoGroupsInArrow")
    assert cogroup_input_plan.count("RepartitionByExpression [id") == n_spreads
