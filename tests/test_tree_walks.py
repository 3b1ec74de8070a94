"""Test that large trees are scored by root-to-leaf traversal."""

from tests.support import make_matrix, make_noisy_binary_data
from wardlens.functions.sparse import SparseRows
from wardlens.learn import trees
from wardlens.learn.forest import RandomForest


def test_large_tree_traversal_matches_evaluating_every_split(spark, monkeypatch):
    matrix = make_matrix(spark, *make_noisy_binary_data(6001)).append(
        ["person_id % 9 - 4"]
    )
    model = RandomForest(2, min_leaf_rows=1).fit(matrix)
    input_columns = matrix.rows.select(*matrix.inputs).toArrow().columns
    postings = model.tests.index(
        SparseRows.from_arrow(*(column.combine_chunks() for column in input_columns))
    )
    leaf_indices = [tree.route.leaves(postings) for tree in model.trees]
    first_values, second_values = (tree.values for tree in model.trees)
    monkeypatch.delattr(trees.LeafRouter, "leaves")
    assert list(model._predict(postings)) == [
        first_values[a] + second_values[b] for a, b in zip(*leaf_indices)
    ]
