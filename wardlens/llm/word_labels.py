"""Infer word labels from document labels, for corpora without span annotations.

A word is labelled if it has a discriminative feature, such as the word itself or its stem: one that
is significantly more frequent in positive documents after correcting for multiple comparisons.
"""

from __future__ import annotations

import math
from itertools import pairwise, product

import numpy as np

from wardlens.llm.text import lengths_to_offsets, offsets_to_segment_ids, positions

MIN_RATE_RATIO = 5.0
WORDS_PER_DOCUMENT = 5


def label_words(
    features: np.ndarray,
    tokens: np.ndarray,
    offsets: np.ndarray,
    is_positive: np.ndarray,
) -> np.ndarray:
    """Return a mask of the tokens in positive documents that have a discriminative feature.

    Column ``tokens[i]`` of ``features`` holds the features of token ``i``. Features are selected
    greedily by score, and each must be significant on the words not yet covered by a stronger one.
    A document contributes at most ``WORDS_PER_DOCUMENT`` distinct words per feature, and
    near-duplicates are downweighted to count as one document.
    """
    n_words = features.shape[1]
    token_doc_ids = offsets_to_segment_ids(offsets)
    word_doc_pairs = np.unique_counts(tokens * len(is_positive) + token_doc_ids).values
    posting_words, posting_docs = np.divmod(word_doc_pairs, len(is_positive))
    posting_offsets = lengths_to_offsets(np.bincount(posting_words, minlength=n_words))
    doc_weights = compute_originality_weights(tokens, offsets) * np.array(
        [~is_positive, is_positive]
    )
    word_counts = np.array(
        [
            np.bincount(posting_words, weights[posting_docs], n_words)
            for weights in doc_weights
        ]
    )
    class_totals = word_counts.sum(axis=1, keepdims=True)
    if not class_totals.all():
        return np.zeros(len(tokens), bool)
    feature_counts = np.zeros((2, features.max() + 1), np.float32)
    for row, (totals, counts) in product(
        features, zip(feature_counts, np.float32(word_counts))
    ):
        np.add.at(totals, row, counts)
    min_score = math.log(
        np.count_nonzero(feature_counts.sum(axis=0) > WORDS_PER_DOCUMENT) + 2
    )
    is_candidate = feature_counts[1] > 0
    is_candidate[is_candidate] = (
        _log_likelihood_ratio(feature_counts[:, is_candidate], class_totals)
        >= min_score
    )
    feature_types, candidate_words = np.nonzero(is_candidate[features])
    candidate_features = features[feature_types, candidate_words]
    covered = np.zeros(n_words, bool)

    def score_feature(feature: int) -> float:
        new_words = candidate_words[
            (candidate_features == feature) & ~covered[candidate_words]
        ]
        doc_ids = posting_docs[
            positions(
                posting_offsets[new_words],
                posting_offsets[new_words + 1] - posting_offsets[new_words],
            )
        ]
        counts = np.minimum(
            np.bincount(doc_ids, minlength=len(is_positive)), WORDS_PER_DOCUMENT
        )
        return _log_likelihood_ratio(doc_weights @ counts[:, None], class_totals)[0]

    for feature in sorted(
        np.flatnonzero(is_candidate), key=score_feature, reverse=True
    ):
        if score_feature(feature) >= min_score:
            covered[candidate_words[candidate_features == feature]] = True
    return covered[tokens] & is_positive[token_doc_ids]


def compute_originality_weights(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Weight each document by the inverse of the median corpus frequency of its word trigrams."""
    base = tokens.max(initial=0) + 1
    trigrams = (tokens * base + np.roll(tokens, 1)) * base + np.roll(tokens, 2)
    unique_trigrams, totals = np.unique_counts(trigrams)
    counts = totals[np.searchsorted(unique_trigrams, trigrams)]
    return np.array(
        [
            1 / np.median(counts[start:end]) if end > start else 1.0
            for start, end in pairwise(offsets)
        ]
    )


def _log_likelihood_ratio(counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    """Score against equal class rates; 0 unless the rate ratio exceeds ``MIN_RATE_RATIO``."""
    expected = counts.sum(axis=0) * class_totals / class_totals.sum()
    ratios = np.divide(counts, expected, out=np.ones_like(expected), where=counts > 0)
    negative_rate, positive_rate = counts / class_totals
    return (counts * np.log(ratios)).sum(axis=0) * (
        positive_rate > MIN_RATE_RATIO * negative_rate
    )
