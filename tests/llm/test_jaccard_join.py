import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    brute_force_components,
    generate_text,
)
from tests.support import collect_sorted_rows
from wardlens.llm import links
from wardlens.llm.chosen_path import ChosenPath
from wardlens.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from wardlens.llm.links import connected_components
from wardlens.llm.queries import near_duplicates
from wardlens.llm.text import pack_binary_column
from wardlens.session import create_local_dataframe
from wardlens.storage import load_table


def assert_equals_brute_force(result_df, texts: dict) -> None:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        shingles[doc_id] = {
            hash((*words[i : i + 5],)) for i in range(max(len(words) - 4, bool(words)))
        }

    def is_near_duplicate(a: int, b: int) -> bool:
        overlap = (
            len(shingles[a] & shingles[b])
            if 4 * len(shingles[a]) <= 5 * len(shingles[b])
            else 0
        )
        return 0 < 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)

    expected = [
        (i, root, degree, i == root)
        for i, degree, root in brute_force_components(list(texts), is_near_duplicate)
    ]
    assert collect_sorted_rows(result_df) == expected


def test_sample_matches_brute_force(spark, small_dir):
    texts = dict(
        load_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert_equals_brute_force(near_duplicates(spark, small_dir), texts)


def test_dense_clusters_chains_and_edge_cases_match_brute_force(spark):
    chain = [generate_text(1, 200)]
    for step in range(15):
        chain.append(apply_random_edits(chain[-1], 3, step))
    unique_words = [f"w{n}" for n in range(104)]
    long_text = generate_text(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *(
            apply_random_edits(generate_text(3, 150), seed % 5, seed)
            for seed in range(200)
        ),
        *(
            generate_text(4, 60) + " " + generate_text(seed, 40)
            for seed in range(100, 200)
        ),
        *(" ".join(unique_words[:n]) for n in (104, 84, 83)),
        *(
            long_text,
            apply_random_edits(long_text, 50, 0).upper(),
            long_text[:150_000] + generate_text(5, 30_000),
        ),
    ]
    random.Random(0).shuffle(texts)
    search = ChosenPath(bucket_rows=8, tile_rows=60)
    result_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), search=search
    )
    assert_equals_brute_force(result_df, dict(enumerate(texts)))


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    map_tiles, tile_row_counts = links.map_tiles, []

    def spy_map_tiles(rows, compare, schema):
        tile_row_counts.append(rows.selectExpr("sum(partners)").first()[0])
        return map_tiles(rows, compare, schema)

    monkeypatch.setattr(links, "map_tiles", spy_map_tiles)
    texts = [
        apply_random_edits(generate_text(0, 200), 1 if seed else 3, seed)
        for seed in range(1500)
    ]
    result_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), search=ChosenPath(tile_rows=50)
    )
    assert collect_sorted_rows(result_df) == [(i, 0, 1499, i == 0) for i in range(1500)]
    assert tile_row_counts == [1499 + 31]


def test_predicted_recall_matches_observed_collision_rate():
    search, n_pairs = ChosenPath(), 3000
    elements = np.random.default_rng(0).integers(
        2**64, size=(n_pairs, 100), dtype=np.uint64
    )

    def compute_paths(sets: np.ndarray) -> set:
        tokens = search.tokens(sets.ravel(), np.arange(n_pairs) * 90)
        roots = (
            np.random.default_rng(1).integers(-(2**63), 2**63, (n_pairs, 2)).tolist()
        )
        columns = {
            "node": range(n_pairs),
            "tokens": pack_binary_column(tokens),
            "paths": roots,
        }
        (extended_batch,) = search.extend(search.depths[-1], [pa.record_batch(columns)])
        return set(zip(*extended_batch.to_pydict().values()))

    colliding_nodes = {
        node
        for node, _ in compute_paths(elements[:, :90]) & compute_paths(elements[:, 10:])
    }
    assert len(colliding_nodes) / n_pairs == pytest.approx(search.recall(2), abs=0.03)
    assert search.recall(search.runs - 1) < 0.999 <= search.recall(search.runs)
    assert replace(search, target_recall=0.9).runs < search.runs


def test_connected_components_on_long_path_and_star_graph(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    result_df = connected_components(
        create_local_dataframe(spark, edges, "node BIGINT, root BIGINT")
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1100), 2000], 1000
    )
    assert collect_sorted_rows(result_df) == sorted(expected.items())


def test_keeps_one_row_per_cluster_and_all_null_id_rows(spark):
    text = generate_text(0, 100)
    docs = documents(
        spark,
        [
            (3, text),
            (3, text),
            (4, apply_random_edits(text, 1, 0)),
            (None, text),
            (5, ""),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [(3,), (5,), (None,)]
    assert drop_near_duplicates(documents(spark, [])).count() == 0
