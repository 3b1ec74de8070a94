import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows
from wardlens.llm import gram_tables
from wardlens.llm.kneser_ney import (
    ALPHABET_SIZE,
    update_ngram_counts,
    extract_character_ngrams,
    compute_cross_entropies,
    estimate_model,
)
from wardlens.llm.language_id import fit_language_identifier, identify_languages
from wardlens.llm.queries import document_languages, held_out
from wardlens.storage import load_table, store_table

# Syllables for each synthetic language.
LANGUAGES = {"aa": "ba de ki lo mu", "bb": "ab ed ik ol um", "cc": "да не то ли мы"}


def trigrams(text: str) -> list[str]:
    padded = "  " + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_probability(ngram: str, counts: Counter) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        ngram[1:], Counter(seen[1:] for seen in counts)
    )
    context_counts = [n for seen, n in counts.items() if seen[:-1] == ngram[:-1]]
    if not context_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = np.clip(
        (count_of_counts[1] + 1) / (count_of_counts[1] + 2 * count_of_counts[2] + 2),
        0.1,
        0.9,
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    langs = list(LANGUAGES) * 400
    rows = [
        (i, generate_text(i, 5 + i % 50, LANGUAGES[lang]), lang)
        for i, lang in enumerate(langs)
    ]
    rows += [
        rows[0],
        (None, "ba", "aa"),
        (2000, None, "aa"),
        (2001, "xyz", None),
        (2002, "1", "dd"),
    ]
    return fit_language_identifier(documents(spark, rows, "lang STRING"))


def test_cross_entropy_matches_reference_kneser_ney():
    train_texts = [generate_text(seed, 12) for seed in range(4)]
    counts = Counter(ngram for text in train_texts for ngram in trigrams(text))
    model = estimate_model(
        *update_ngram_counts(
            pa.array(train_texts, pa.binary()), np.zeros((0, 3), "u4"), []
        )
    )
    texts = [train_texts[0], "Bade, 42 KILO!", "", "qué ñ 日本"]
    cross_entropies = compute_cross_entropies(
        [model], extract_character_ngrams([text.encode() for text in texts], 3)
    )[:, 0]
    expected = [
        np.mean(
            [
                -math.log2(reference_probability(ngram, counts))
                for ngram in trigrams(text)
            ]
            or [0]
        )
        for text in texts
    ]
    assert cross_entropies == pytest.approx(expected)


def test_large_alphabet_language_keeps_all_ngrams(spark):
    # Synthetic text of random ideographs, so nearly every n-gram is unique.
    text = "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x5E00, 300_000)))
    (model,) = fit_language_identifier(
        documents(spark, [(0, text, "zz")], "lang STRING")
    ).models
    expected_model = estimate_model(
        *update_ngram_counts(pa.array([text], pa.binary()), np.zeros((0, 4), "u4"), [])
    )
    assert len(model.grams) == len(expected_model.grams)
    assert all(map(np.array_equal, model, expected_model))


@pytest.mark.parametrize("order", [1, 4])
def test_models_above_broadcast_threshold_give_same_scores(spark, monkeypatch, order):
    monkeypatch.setattr(gram_tables, "LOOKUP_BYTES", 1500)
    langs = list(LANGUAGES) * 80
    rows = [
        (i, generate_text(i, 5 + i % 50, LANGUAGES[lang]), lang)
        for i, lang in enumerate(langs)
    ]
    train_df = documents(spark, [*rows, (900, "1", "ab")], "lang STRING")
    broadcast_model = fit_language_identifier(train_df, order, rejection_rate=0.2)
    join_model = fit_language_identifier(
        train_df, order, broadcast_grams=5, rejection_rate=0.2
    )
    assert (
        broadcast_model.table is None
        and join_model.table is not None
        and not join_model.models
    )
    assert join_model.languages == broadcast_model.languages == tuple(LANGUAGES)
    assert join_model.tolerance == pytest.approx(
        broadcast_model.tolerance
    ) and math.isfinite(broadcast_model.tolerance)

    texts = [
        generate_text(5000 + i, 30, LANGUAGES[lang])
        for i, lang in enumerate(langs[:60])
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "qué ñ 日本",
        generate_text(0, 2000, "ba de str ung да"),
    ]
    for rows in (
        [*enumerate(texts), (None, "да"), (None, "да")],
        [(0, "日本")],
        [(0, None)],
        [],
    ):
        docs = documents(spark, rows)
        expected, actual = (
            collect_sorted_rows(identify_languages(docs, model))
            for model in (broadcast_model, join_model)
        )
        assert [(*row[:2], row[4]) for row in actual] == [
            (*row[:2], row[4]) for row in expected
        ]
        scores = (
            np.array([row[2:4] for row in result], float)
            for result in (actual, expected)
        )
        np.testing.assert_allclose(*scores, rtol=1e-9)


def test_accepts_known_languages_and_rejects_unknown_language(spark, identifier):
    langs = list(LANGUAGES) * 100
    texts = [
        generate_text(5000 + i, 30, LANGUAGES[lang]) for i, lang in enumerate(langs)
    ]
    texts += [generate_text(i, 30, "ba de str ung zw") for i in range(20)]
    rows = sorted(
        identify_languages(documents(spark, enumerate(texts)), identifier).collect()
    )
    assert identifier.languages == tuple(LANGUAGES)
    assert [row.lang_pred for row in rows[:300]] == langs
    assert all(0.9 < row.score <= 1 for row in rows[:300])
    assert sum(row.rejected for row in rows[:300]) <= 12
    assert all(row.rejected and row.lang_pred in LANGUAGES for row in rows[300:])


def test_handles_edge_cases_and_scores_long_texts_without_truncation(spark, identifier):
    long_text = (
        generate_text(0, 200_000, LANGUAGES["aa"])
        + " "
        + generate_text(0, 400_000, LANGUAGES["cc"])
    )
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ?! 😀 ́"),
        (3, long_text),
        (None, "да"),
        (None, "да"),
    ]
    actual = collect_sorted_rows(identify_languages(documents(spark, rows), identifier))
    assert [row[1:] for row in actual[:3]] == [("und", 0.0, None, True)] * 3
    assert [row[1] for row in actual[3:]] == ["cc"] * 3
    assert identify_languages(documents(spark, []), identifier).count() == 0


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = documents(
        spark, [(1, "same text", "zz"), (2, "same text", "mm")], "lang STRING"
    )
    for train_df, expected in ((docs, ("mm", 0.5)), (docs.limit(0), ("und", 0.0))):
        prediction = identify_languages(docs, fit_language_identifier(train_df)).first()
        assert (prediction.lang_pred, prediction.score) == pytest.approx(expected)


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = load_table(spark, medium_dir, "documents")
    predictions_df = document_languages(spark, medium_dir)
    held_out_pdf = predictions_df.where("held_out").join(docs, "doc_id").toPandas()
    assert (held_out_pdf.lang == held_out_pdf.lang_pred).mean() > 0.95
    masked_df = docs.withColumn("lang", F.when(held_out(), "xx").otherwise(docs.lang))
    store_table(masked_df.repartition(3), str(tmp_path), "documents")
    assert collect_sorted_rows(
        document_languages(spark, str(tmp_path))
    ) == collect_sorted_rows(predictions_df)
