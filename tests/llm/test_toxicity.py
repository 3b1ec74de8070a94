import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import pairwise_auc, collect_sorted_rows
from wardlens.llm.crf import forward_backward
from wardlens.llm.queries import held_out, toxicity_scores
from wardlens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from wardlens.session import create_local_dataframe
from wardlens.storage import load_table, store_table

# Made-up insults for the test.
INSULTS = ["grubwit", "snarfle", "zonkhead"]


def generate_toxic_text(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for position in rng.sample(range(n_words), 3):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(i) if i % 5 == 0 else generate_text(i, 80)
        for i in range(400)
    ]
    texts += [
        apply_random_edits(generate_toxic_text(1000), 1, seed) for seed in range(60)
    ]
    labels = [(i, int(i % 5 == 0 or i >= 400)) for i in range(len(texts))]
    edge_case_docs = [(None, "x"), (1, texts[1]), (600, None), (601, "")]
    edge_case_labels = [(None, 1), (1, 0), (600, 1), (601, 0), (2, None), (999, 1)]
    docs = documents(spark, [*enumerate(texts), *edge_case_docs])
    return fit_toxicity(docs, make_labels_df(spark, labels + edge_case_labels))


@pytest.mark.parametrize("transition", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(transition):
    offsets = np.cumsum([0, 0, 1, 9, 0, 2, 11, 10, 7, 0])
    scores = np.random.default_rng(0).normal(-1, 3, offsets[-1])
    posterior = forward_backward(scores, transition, offsets)
    for start, end in pairwise(np.unique(offsets)):
        tags = np.array(list(product((0, 1), repeat=end - start)))
        pairs = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(tags @ scores[start:end] + transition * pairs.sum(axis=1))
        assert posterior.inside[start:end] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert posterior.continued[start:end] == pytest.approx(
            [0, *weights @ pairs / weights.sum()]
        )
        assert posterior.log_partition[start:end].sum() == pytest.approx(
            np.log(weights.sum())
        )


def test_span_offsets_match_toxic_words(spark, model):
    texts = [
        "😀 ba Grubwit, de ki snarfle",
        generate_text(7, 200_000) + " zonkhead",
        generate_toxic_text(1000),
    ]
    scored_rows = sorted(
        score_toxicity(documents(spark, enumerate(texts)), model).collect()
    )
    span_texts = [
        [text[span.start : span.end] for span in row.spans]
        for text, row in zip(texts, scored_rows)
    ]
    assert span_texts[:2] == [["Grubwit", "snarfle"], ["zonkhead"]]
    assert set(" ".join(span_texts[2]).split()) <= set(INSULTS)


def test_drops_toxic_rows_and_keeps_clean_and_edge_case_rows(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 50)),
        (20, generate_text(2, 9000)),
        (20, generate_text(2, 9000)),
    ]
    docs = documents(
        spark, [*clean_rows, *((i, generate_toxic_text(i)) for i in range(2000, 2020))]
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents(spark, clean_rows)
    )
    min_score = min(row.score for row in score_toxicity(docs, model).collect())
    assert (
        0 < min_score
        and score_toxicity(docs, model, min_score).where("predicted = 0").count() == 0
    )


def test_learns_multi_word_phrases_from_span_annotations(spark):
    phrase = "utter grubwit"
    prefixes = [generate_text(i, 20) + " " for i in range(60)]
    texts = [
        prefix + (phrase if i % 2 else "ba") + " de"
        for i, prefix in enumerate(prefixes)
    ]
    annotations = [
        (i, len(prefixes[i]), len(prefixes[i]) + len(phrase)) for i in range(1, 60, 2)
    ]
    spans = create_local_dataframe(
        spark, annotations, "doc_id BIGINT, start INT, end INT"
    )
    docs = documents(spark, enumerate(texts))
    span_model = fit_toxicity(
        docs, make_labels_df(spark, [(i, i % 2) for i in range(60)]), spans
    )
    predicted_spans = (
        score_toxicity(docs, span_model)
        .selectExpr("doc_id", "inline(spans)")
        .drop("probability")
    )
    assert (
        collect_sorted_rows(predicted_spans) == annotations
        and span_model.tagger.transition > 0
    )


def test_model_fitted_on_empty_data_flags_nothing(spark):
    empty_model = fit_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert score_toxicity(documents(spark, []), empty_model).count() == 0
    assert (
        drop_toxic(
            documents(spark, [(1, generate_toxic_text(1, 5000)), (2, None)]),
            empty_model,
        ).count()
        == 2
    )


def test_held_out_scores_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = load_table(spark, medium_dir, "labels")
    scored_df = toxicity_scores(spark, medium_dir).drop("spans")
    held_out_pdf = scored_df.where("held_out").join(labels, "doc_id").toPandas()
    assert pairwise_auc(held_out_pdf.toxic, held_out_pdf.score) > 0.85
    assert (held_out_pdf.toxic == held_out_pdf.predicted).mean() > 0.93
    store_table(
        load_table(spark, medium_dir, "documents").repartition(3),
        str(tmp_path),
        "documents",
    )
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(held_out().cast("int"))
    )
    store_table(flipped_labels, str(tmp_path), "labels")
    rescored_rows = collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path)).drop("spans")
    )
    assert np.allclose(rescored_rows, collect_sorted_rows(scored_df))
