from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import add_conflicting_columns, brute_force_components, query_rows
from tests.support import collect_sorted_rows
from wardlens.llm import links
from wardlens.llm.embedding_dedup import GraphSearch, cluster_embeddings
from wardlens.llm.proximity_graph import (
    build_neighbour_graph,
    range_search,
    normalise_vectors,
)
from wardlens.llm.queries import embedding_duplicates
from wardlens.llm.queries_sql import EMBEDDING_COMPONENTS
from wardlens.session import create_local_dataframe


def embeddings(spark, rows):
    return add_conflicting_columns(
        create_local_dataframe(
            spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
        )
    )


def make_near_duplicate_vectors(n_pairs: int, cluster_size: int) -> np.ndarray:
    """Generate pairs near the cosine threshold, a dense cluster and some exact duplicates."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(n_pairs, 32))
    perturbed = base + 0.33 * rng.normal(size=base.shape)
    dense_cluster = rng.normal(size=32) + 0.2 * rng.normal(size=(cluster_size, 32))
    return rng.permutation(
        np.vstack([base, perturbed, dense_cluster, base[:20], base[:5]])
    )


def test_sample_matches_reference_sql(spark, medium_dir):
    result_df = embedding_duplicates(spark, medium_dir).drop("audited_recall")
    assert collect_sorted_rows(result_df) == query_rows(
        EMBEDDING_COMPONENTS, medium_dir, "embeddings"
    )


def test_pruning_keeps_one_neighbour_in_each_direction():
    angles = np.array([0, 0.1, 0.11, 0.12, -0.2, -0.21])
    neighbours = build_neighbour_graph(
        np.column_stack([np.cos(angles), np.sin(angles)]), 4, 1.2
    )
    assert neighbours[0].tolist() == [1, 4, -1, -1]


def test_range_search_from_single_entry_point_expands_beyond_beam_width():
    unit_vectors = normalise_vectors(
        np.random.default_rng(0).normal(size=(600, 3))
    ).astype(np.float32)
    adjacency = np.zeros((600, 601), bool)
    np.put_along_axis(
        adjacency, build_neighbour_graph(unit_vectors, 10, 1.2), True, axis=1
    )
    matches = range_search(
        unit_vectors,
        unit_vectors,
        adjacency[:, :600],
        np.zeros((600, 1), int),
        0.7,
        beam=4,
    )
    assert (matches == (unit_vectors @ unit_vectors.T >= 0.7)).mean() > 0.9999


def test_links_have_high_recall_without_false_positives_or_double_counting(spark):
    vectors = make_near_duplicate_vectors(1200, 400)
    cosines = normalise_vectors(vectors) @ normalise_vectors(vectors).T
    labels = [int(i % 7 == 0) for i in range(len(vectors))]
    adjacency = ((cosines >= 0.93) & np.equal.outer(labels, labels)).tolist()
    expected = np.array(
        brute_force_components(list(range(len(vectors))), lambda a, b: adjacency[a][b])
    )
    df = embeddings(spark, zip(range(len(vectors)), vectors.tolist(), labels))
    # These sizes force two levels of shard splitting and spread the dense cluster over several tiles.
    actual = np.array(
        collect_sorted_rows(
            cluster_embeddings(df, GraphSearch(shard_rows=80, tile_rows=150))
        )
    )
    has_links = expected[:, 1] > 0
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert (actual[has_links, 1] / expected[has_links, 1]).mean() >= 0.95
    assert (actual[:, 2] == expected[:, 2]).mean() >= 0.97
    assert (expected[actual[:, 2].astype(int), 2] == expected[:, 2]).all()


def test_dense_cluster_with_outliers_gets_exact_counts_from_few_tiles(
    spark, monkeypatch
):
    map_tiles, tile_row_counts = links.map_tiles, []

    def spy_map_tiles(rows, compare, schema):
        tile_row_counts.append(rows.selectExpr("sum(partners)").first()[0])
        return map_tiles(rows, compare, schema)

    monkeypatch.setattr(links, "map_tiles", spy_map_tiles)
    noise = np.random.default_rng(0).normal(size=(1000, 32))
    vectors = 1 + np.repeat([0.05, 0.3], [970, 30])[:, None] * noise
    adjacency = (
        normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.93
    ).tolist()
    df = embeddings(
        spark, ((i, vector, 0) for i, vector in enumerate(vectors.tolist()))
    )
    result_df = cluster_embeddings(df, GraphSearch(tile_rows=50)).drop(
        "kept", "audited_recall"
    )
    assert collect_sorted_rows(result_df) == brute_force_components(
        list(range(1000)), lambda a, b: adjacency[a][b]
    )
    assert tile_row_counts[0] < 2000


def test_audit_retries_with_wider_search_when_recall_is_low(spark):
    vectors = make_near_duplicate_vectors(300, 0)
    df = embeddings(
        spark, ((i, vector, 0) for i, vector in enumerate(vectors.tolist()))
    )
    narrow_search = GraphSearch(shard_rows=40, overlap=1, target_recall=0.995)
    with pytest.raises(RuntimeError, match="recall"):
        cluster_embeddings(df, replace(narrow_search, attempts=1))
    assert cluster_embeddings(df, narrow_search).first().audited_recall >= 0.995


@pytest.fixture
def blind_search(spark, monkeypatch):
    """Stub the tile search to return no links, so only dense cluster cores are linked."""
    empty_df = create_local_dataframe(spark, [], links.LINK_SUMMARY_SCHEMA)
    monkeypatch.setattr(links, "map_tiles", lambda *_: empty_df)


def test_audit_detects_missed_pairs_despite_dense_cluster(spark, blind_search):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(100, 32))
    vectors = np.vstack(
        [
            1 + 0.01 * rng.normal(size=(300, 32)),
            random_vectors,
            random_vectors[:2] + 0.01,
        ]
    )
    df = embeddings(
        spark, ((i, vector, 0) for i, vector in enumerate(vectors.tolist()))
    )
    with pytest.raises(RuntimeError, match="recall"):
        cluster_embeddings(df, GraphSearch(tile_rows=50, attempts=1))


def test_audit_samples_more_blocks_to_find_rare_pair(spark, blind_search):
    random_vectors = np.random.default_rng(0).normal(size=(60, 32))
    vectors = np.vstack([random_vectors, random_vectors[-1] + 0.01]).tolist()
    sampling_order = spark.range(len(vectors)).orderBy(F.xxhash64("id")).collect()
    df = embeddings(
        spark, ((row.id, vector, 0) for row, vector in zip(sampling_order, vectors))
    )
    with pytest.raises(RuntimeError, match="recall"):
        cluster_embeddings(df, GraphSearch(audit_rows=10, attempts=1))


def test_audited_recall_is_null_without_links(spark):
    result_df = cluster_embeddings(
        embeddings(spark, [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0)])
    )
    assert (
        collect_sorted_rows(result_df.select("n_links", "audited_recall"))
        == [(0, None)] * 2
    )
    assert dict(result_df.dtypes)["audited_recall"] == "double"


def test_invalid_or_incomparable_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [3.0, 4.0], None), (21, [3.0, 4.0], None), (22, [3.0, 4.0, 0.0], 1)]
    rows += [(23, [3.0, 4.0], 2)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [3.0, 4.0], 1)] * 2 + [(31, [3e300, 4e300], 1), (32, [3.0, 4.0], 1)]
    result_df = cluster_embeddings(embeddings(spark, [*rows, (None, [3.0, 4.0], 1)]))
    expected_linked = [(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]
    assert (
        collect_sorted_rows(result_df.drop("audited_recall"))
        == expected_singletons + expected_linked
    )
    assert cluster_embeddings(embeddings(spark, [])).count() == 0


def test_threshold_is_inclusive_and_labels_can_be_ignored(spark):
    df = embeddings(
        spark, [(1, [1.0, 0.0, 0.0, 0.0], 1), (2, [1.0, 1.0, 1.0, 1.0], None)]
    )
    result_df = cluster_embeddings(df, GraphSearch(threshold=0.5), label=None)
    assert collect_sorted_rows(result_df.select("vec_id", "component_id")) == [
        (1, 1),
        (2, 1),
    ]
