from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    plain_ids,
    generate_text,
)
from tests.support import collect_sorted_rows
from wardlens.operators import joins
from wardlens.session import create_local_dataframe
from wardlens.storage import load_table, store_table


def test_joins_above_broadcast_limit_give_same_result(spark, small_dir, monkeypatch):
    def collect_packed_token_counts():
        return collect_sorted_rows(
            corpus_pipeline.run(spark, small_dir).groupBy("doc_id").sum("length")
        )

    expected = collect_packed_token_counts()
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    assert collect_packed_token_counts() == expected


def test_each_filter_stage_drops_rows_and_remaining_docs_are_packed(
    spark, medium_dir, tmp_path
):
    docs = load_table(spark, medium_dir, "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.PIPELINE_STAGES
    rows = set(docs.collect())
    for name, stage in filter_stages:
        filtered_df = store_table(stage(spark, docs, medium_dir), str(tmp_path), name)
        filtered_rows = filtered_df.collect()
        assert filtered_df.dtypes == docs.dtypes
        assert set(filtered_rows) < rows and len(filtered_rows) == len(
            set(filtered_rows)
        ) > 0.7 * len(rows)
        docs, rows = filtered_df, set(filtered_rows)
    token_counts = (
        pack_stage(spark, docs, medium_dir).groupBy("doc_id").sum("length").collect()
    )
    assert dict(token_counts) == {
        row.doc_id: len(plain_ids(row.text)) + 1 for row in rows
    }


@pytest.mark.parametrize(
    "available, kept",
    [
        ({"a": 100}, {"a": 100}),
        ({"a": 70, "b": 70, None: 70}, {"a": 70, "b": 70, None: 70}),
        ({"a": 120, "b": 100, "c": 100}, {"a": 100, "b": 100, "c": 100}),
        ({"a": 199, "b": 1}, {"a": 159, "b": 1}),
    ],
)
def test_mixing_downsamples_only_overrepresented_sources(spark, available, kept):
    rows = [
        (i, "w " * 10, source) for i, source in enumerate(Counter(available).elements())
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, documents(spark, rows, "source STRING"), ""
    )
    sampled_rows = mixed_df.collect()
    assert Counter(row.source for row in sampled_rows) == kept
    assert len({row.doc_id for row in sampled_rows}) == len(sampled_rows)


@pytest.mark.parametrize("filled", [True, False])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, filled):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 2000) for seed in range(40)),
        apply_random_edits(generate_text(0, 2000), 2, 0),
    ]
    rows = [(i, text, [None, "a"][i % 2]) for i, text in enumerate(texts)]
    rows += [rows[10], (None, generate_text(99, 30_000), "a")]
    store_table(
        documents(spark, rows * filled, "source STRING"), str(tmp_path), "documents"
    )
    label_rows = [(0, 0), (1, None), (7, 0)] * filled
    store_table(
        create_local_dataframe(spark, label_rows, "doc_id BIGINT, toxic INT"),
        str(tmp_path),
        "labels",
    )
    first_segments = (
        corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").collect()
    )
    doc_id_counts = Counter(row.doc_id for row in first_segments)
    assert len(doc_id_counts) == doc_id_counts.total() >= 20 * filled
    assert not doc_id_counts.keys() & {0, 1, len(texts) - 1}
