"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags words using whole-word, prefix and suffix features. Its marginals give the toxic spans,
and logistic regression maps the count and density of toxic words to the probability that a document
is toxic. Fitting uses a bounded sample; scoring is one pass over full texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wardlens.llm.crf import ChainCRF, Posterior, fit_crf
from wardlens.llm.frames import (
    sample_labelled_documents,
    configure_text_processing,
    to_utf8_bytes,
)
from wardlens.llm.text import (
    DIGIT,
    HASH_BASE,
    TextBatch,
    WordSpans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_batch_slices,
)
from wardlens.llm.word_labels import label_words, compute_originality_weights

FEATURE_BITS = 21
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
SUFFIX_LENGTHS = (4, 6)
DEFAULT_THRESHOLD = 0.3
# Added to each text's word count to stabilise the density estimate for short texts.
SMOOTHING_WORDS = 50

SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "probability": pa.float64()}
)
ASSESSMENT_TYPE = pa.struct({"score": pa.float64(), "spans": pa.list_(SPAN_TYPE)})


@dataclass(frozen=True)
class ToxicityModel:
    tagger: ChainCRF
    document_weights: np.ndarray

    def column(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return a struct column with each text's ``score`` and ``spans``."""
        configure_text_processing(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        def assess(texts: pa.Array) -> pa.Array:
            chunks = [
                broadcast_model.value.assess(texts[batch_slice].to_pylist())
                for batch_slice in iter_batch_slices(texts)
            ]
            return pa.chunked_array(chunks, ASSESSMENT_TYPE).combine_chunks()

        return F.arrow_udf(assess, from_arrow_type(ASSESSMENT_TYPE))(
            to_utf8_bytes(text_col)
        )

    def assess(self, texts: Sequence[bytes]) -> pa.StructArray:
        batch = TextBatch(texts)
        words = batch.words(DIGIT)
        posterior = self.tagger.posterior(_features(batch, words), words.bounds)
        scores = _sigmoid(
            _aggregate_posteriors(posterior, words.bounds) @ self.document_weights
        )
        spans = _extract_spans(batch, words, posterior.inside)
        return pa.StructArray.from_arrays(
            [pa.array(scores), spans], type=ASSESSMENT_TYPE
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans: DataFrame | None = None,
    max_documents: int = 2000,
    max_bytes: int = 4_000_000,
) -> ToxicityModel:
    """Fit on a sample of at most ``max_documents`` and ``max_bytes`` of text for each label.

    ``labels`` has ``doc_id`` and ``toxic``, 0 or 1; other values are ignored, and a document with
    both counts as toxic. ``spans``, with ``doc_id``, ``start`` and ``end`` in code points, marks
    the toxic words. If it is omitted, word labels are inferred from the document labels. Without
    toxic examples, the model predicts nothing as toxic.
    """
    raw_labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    doc_labels = (
        raw_labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample = (
        sample_labelled_documents(docs, doc_labels, max_documents, max_bytes)
        .toArrow()
        .sort_by("doc_id")
    )
    features, tokens, words = _tokenise(sample["text"].combine_chunks())
    sample_labels = sample["label"].to_numpy()
    if spans is None:
        tags = label_words(features, tokens, words.bounds, sample_labels == 1)
    else:
        tags = _mask_words_in_spans(spans, sample["doc_id"].to_pylist(), words)
    tagger = fit_crf(features, tokens, tags, words.bounds, 1 << FEATURE_BITS)
    doc_features = _aggregate_posteriors(
        tagger.posterior(features, words.bounds, tokens), words.bounds
    )
    # Both classes are sampled up to the same limit, so reweight to restore their true proportions.
    weights = (
        sample["population"].to_numpy() / np.bincount(sample_labels)[sample_labels]
    )
    weights *= compute_originality_weights(tokens, words.bounds)
    return ToxicityModel(tagger, _fit_logistic(doc_features, sample_labels, weights))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` from 0 to 1, ``predicted`` and the toxic ``spans`` per row.

    ``predicted`` is 1 when ``score >= threshold``. A span is a run of words with toxicity
    probability above 0.5, with ``start`` and ``end`` in code points and the words' mean
    ``probability``. The result depends only on the full text, so duplicate rows get the same
    score. Null and empty texts score like any text without toxic words, and have no spans.
    Empty input gives an empty result.
    """
    scored_df = docs.select("doc_id", model.column(docs.sparkSession).alias("toxicity"))
    predicted = (F.col("toxicity.score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", "toxicity.score", predicted, "toxicity.spans")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.where(model.column(docs.sparkSession)["score"] < threshold)


def _features(batch: TextBatch, words: WordSpans) -> np.ndarray:
    """Return a matrix of hashed whole-word, prefix and suffix features, one column per word."""
    starts, ends, _ = words
    substring_ranges = [
        (starts, ends),
        *((starts, np.minimum(starts + length, ends)) for length in PREFIX_LENGTHS),
        *((np.maximum(ends - length, starts), ends) for length in SUFFIX_LENGTHS),
    ]
    features = np.empty((len(substring_ranges), len(starts)), np.int32)
    for feature_type, substring_range in enumerate(substring_ranges):
        multiplier = np.uint64(pow(HASH_BASE + 2, feature_type + 1, 2**64))
        features[feature_type] = (batch.hashes(*substring_range) * multiplier) >> (
            64 - FEATURE_BITS
        )
    return features


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, WordSpans]:
    """Return the features of distinct words, each token's word ID, and its span within its text."""
    chunks, vocab_offset = [], 0
    for batch_slice in [*iter_batch_slices(texts), slice(0)]:
        batch = TextBatch(texts[batch_slice].to_pylist())
        starts, ends, offsets = batch.words(DIGIT)
        text_starts = batch.bounds[offsets_to_segment_ids(offsets)]
        word_hashes, first_indices, tokens, _ = np.unique_all(
            batch.hashes(starts, ends)
        )
        features = _features(
            batch, WordSpans(starts[first_indices], ends[first_indices], offsets)
        )
        span_arrays = (
            np.int32(starts - text_starts),
            np.int32(ends - text_starts),
            np.diff(offsets),
        )
        chunks.append((features, word_hashes, tokens + vocab_offset, *span_arrays))
        vocab_offset += len(word_hashes)
    features, word_hashes, tokens, starts, ends, counts = map(np.hstack, zip(*chunks))
    chunks.clear()
    _, first_indices, global_ids, _ = np.unique_all(word_hashes)
    return (
        features.take(first_indices, axis=1),
        global_ids[tokens],
        WordSpans(starts, ends, lengths_to_offsets(counts)),
    )


def _mask_words_in_spans(
    spans: DataFrame, doc_ids: list[int], words: WordSpans
) -> np.ndarray:
    """Return a boolean mask of the words that overlap one of their document's ``spans``."""
    doc_index = {doc_id: i for i, doc_id in enumerate(doc_ids)}
    sample_spans = (
        spans.select("doc_id", "start", "end")
        .dropna()
        .where(F.col("doc_id").isin(doc_ids))
    )
    mask = np.zeros(len(words.starts), bool)
    for doc_id, start, end in sample_spans.distinct().collect():
        doc_slice = slice(
            words.bounds[doc_index[doc_id]], words.bounds[doc_index[doc_id] + 1]
        )
        mask[doc_slice] |= (words.starts[doc_slice] < end) & (
            words.ends[doc_slice] > start
        )
    return mask


def _aggregate_posteriors(posterior: Posterior, offsets: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, P(any toxic word), log expected count and density."""
    text_ids = offsets_to_segment_ids(offsets)
    counts = np.diff(offsets)
    expected = np.bincount(text_ids, posterior.inside, len(counts))
    any_toxic = -np.expm1(-np.bincount(text_ids, posterior.log_partition, len(counts)))
    percent = 100 * expected / (counts + SMOOTHING_WORDS)
    return np.column_stack(
        [np.ones(len(counts)), any_toxic, np.log1p(expected), np.log1p(percent)]
    )


def _extract_spans(
    batch: TextBatch, words: WordSpans, marginals: np.ndarray
) -> pa.ListArray:
    toxic_indices = np.flatnonzero(marginals > 0.5)
    text_ids = np.searchsorted(words.bounds, toxic_indices, "right") - 1
    run_starts = np.flatnonzero(np.diff(toxic_indices + text_ids, prepend=-2) > 1)
    lengths = np.diff(run_starts, append=len(toxic_indices))
    text_starts = batch.bounds[text_ids[run_starts]]
    fields = (
        words.starts[toxic_indices[run_starts]] - text_starts,
        words.ends[toxic_indices[run_starts] + lengths - 1] - text_starts,
        np.add.reduceat(marginals[toxic_indices], run_starts) / lengths,
    )
    offsets = np.searchsorted(text_ids[run_starts], np.arange(len(words.bounds)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, type=SPAN_TYPE)
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit by damped Newton steps, with a weak prior that texts without toxic words are benign."""
    prior = np.array([-3.0, 0.0, 1.0, 1.0])
    l2_penalty = 0.1
    coefficients = prior.copy()
    for _ in range(100):
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probabilities - labels)) + l2_penalty * (
            coefficients - prior
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities)) @ features
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(prior)), gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
