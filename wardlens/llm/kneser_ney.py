"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998) stored as sorted hash arrays."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.text import (
    HASH_BASE,
    LETTER,
    MARK,
    TextBatch,
    lengths_to_offsets,
    iter_batch_slices,
)

# All models back off to the same uniform distribution, sized to roughly the number of Unicode letters.
ALPHABET_SIZE = 1 << 17
# Text is processed in slices of this size; each distinct n-gram is looked up once per slice.
GRAM_SLICE_BYTES = 2 << 20
DISCOUNT_RANGE = 0.1, 0.9
_BOUNDARY = ord(" ")

NgramCounts = tuple[np.ndarray, np.ndarray]


class NgramIndex(NamedTuple):
    """Distinct n-grams of a text batch, one per row, and the index of the one ending at each character."""

    distinct: np.ndarray
    sequence: np.ndarray
    bounds: np.ndarray


class CharacterModel(NamedTuple):
    """Interpolated log probabilities for n-grams of all orders, with log backoff weights."""

    grams: np.ndarray
    log_chances: np.ndarray
    contexts: np.ndarray
    log_backoffs: np.ndarray

    def log_chance(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log probability of each row's last character given the preceding characters."""
        log_probs = np.zeros(len(ngrams))
        unmatched = np.arange(len(ngrams))
        for start in range(ngrams.shape[1]):
            suffixes = ngrams[unmatched, start:]
            indices, found = _lookup_keys(self.grams, _hash_ngrams(suffixes.T))
            log_probs[unmatched[found]] += self.log_chances[indices[found]]
            unmatched = unmatched[~found]
            indices, found = _lookup_keys(
                self.contexts, _hash_ngrams(suffixes[~found, :-1].T)
            )
            log_probs[unmatched[found]] += self.log_backoffs[indices[found]]
        log_probs[unmatched] -= math.log(ALPHABET_SIZE)
        return log_probs


def extract_character_ngrams(texts: Sequence[bytes], order: int) -> NgramIndex:
    """Extract character n-grams from lowercased words, each followed by a boundary marker.

    Texts without letters produce no n-grams.
    """
    text_batch = TextBatch(texts)
    starts = text_batch.bounds[:-1]
    in_word = text_batch.kinds >= MARK
    has_letter = np.maximum.reduceat(text_batch.kinds, starts) == LETTER
    keep_mask = (in_word | np.roll(in_word, 1)) & np.repeat(
        has_letter, np.diff(text_batch.bounds)
    )
    offsets = lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))
    # Left-pad each text with boundary markers so that its n-grams do not overlap the previous text.
    pad_indices = np.repeat(offsets[:-1], order)
    padded = np.insert(
        np.where(in_word, text_batch.codes, _BOUNDARY)[keep_mask],
        pad_indices,
        _BOUNDARY,
    )
    is_valid_window = np.insert(np.ones(offsets[-1], bool), pad_indices, False)[
        order - 1 :
    ]
    windows = np.lib.stride_tricks.sliding_window_view(padded, order)
    encoded = pa.array(_hash_ngrams(windows.T)[is_valid_window]).dictionary_encode()
    sequence = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[sequence] = np.flatnonzero(is_valid_window)
    return NgramIndex(windows[unique_indices], sequence, offsets)


def update_ngram_counts(
    texts: pa.Array, ngrams: np.ndarray, counts: np.ndarray
) -> NgramCounts:
    """Return the existing n-gram counts merged with the counts from ``texts``."""
    for row_slice in iter_batch_slices(texts, GRAM_SLICE_BYTES):
        new_ngrams = extract_character_ngrams(
            texts[row_slice].to_pylist(), ngrams.shape[1]
        )
        ngrams, counts = _merge_counts(
            np.vstack([ngrams, new_ngrams.distinct]),
            np.hstack([counts, np.bincount(new_ngrams.sequence)]),
        )
    return ngrams, counts


def estimate_model(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Estimate a model from n-grams (one per row) and their counts.

    The highest order uses raw counts. Lower orders use continuation counts: the number of distinct
    characters that precede an n-gram. Each order has its own discount, estimated from its n-grams
    with a count of one or two.
    """
    counts_by_order = [_merge_counts(ngrams, counts)]
    while len(counts_by_order) < ngrams.shape[1]:
        higher_order_ngrams = counts_by_order[-1][0]
        counts_by_order.append(
            _merge_counts(higher_order_ngrams[:, 1:], np.ones(len(higher_order_ngrams)))
        )

    tables = []
    keys = _hash_ngrams(np.zeros((0, 1), np.uint32))
    probs = np.array([1 / ALPHABET_SIZE])
    for ngrams, counts in reversed(counts_by_order):
        n1 = np.count_nonzero(counts == 1)
        n2 = np.count_nonzero(counts == 2)
        discount = np.clip((n1 + 1) / (n1 + 2 * n2 + 2), *DISCOUNT_RANGE)
        contexts, context_ids = np.unique_inverse(_hash_ngrams(ngrams[:, :-1].T))
        totals = np.bincount(context_ids, counts)
        backoffs = discount * np.bincount(context_ids) / totals
        lower_order_probs = probs[np.searchsorted(keys, _hash_ngrams(ngrams[:, 1:].T))]
        probs = (counts - discount) / totals[context_ids] + backoffs[
            context_ids
        ] * lower_order_probs
        keys = _hash_ngrams(ngrams.T)
        tables.append((keys, np.log(probs), contexts, np.log(backoffs)))
    keys, log_probs, contexts, log_backoffs = map(np.concatenate, zip(*tables))
    key_order = np.argsort(keys)
    context_order = np.argsort(contexts)
    return CharacterModel(
        keys[key_order],
        log_probs[key_order],
        contexts[context_order],
        log_backoffs[context_order],
    )


def compute_cross_entropies(
    models: Sequence[CharacterModel], ngram_index: NgramIndex
) -> np.ndarray:
    """Return bits per character, with one row per text and one column per model.

    Texts without letters score 0.
    """
    lengths = np.diff(ngram_index.bounds)
    non_empty = lengths > 0
    entropies = np.zeros((len(lengths), len(models)))
    for column, model in enumerate(models):
        log_probs = model.log_chance(ngram_index.distinct)[ngram_index.sequence]
        totals = np.add.reduceat(log_probs, ngram_index.bounds[:-1][non_empty])
        entropies[non_empty, column] = totals / lengths[non_empty] / -math.log(2)
    return entropies


def compute_ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Compute the hash key for each row, which may be an n-gram or a context."""
    return _hash_ngrams(ngrams.T)


def get_lookup_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return all suffix and context keys that ``log_chance`` may look up for these n-grams."""
    suffixes = [ngrams[:, start:] for start in range(ngrams.shape[1])]
    parts = suffixes + [suffix[:, :-1] for suffix in suffixes]
    return pc.unique(
        pa.chunked_array([compute_ngram_keys(part) for part in parts])
    ).to_numpy()


def _merge_counts(ngrams: np.ndarray, counts: np.ndarray) -> NgramCounts:
    """Deduplicate n-grams and sum their counts, returning them sorted by hash."""
    _, unique_indices, inverse = np.unique(
        _hash_ngrams(ngrams.T), return_index=True, return_inverse=True
    )
    return ngrams[unique_indices], np.bincount(inverse, counts)


def _hash_ngrams(columns: np.ndarray) -> np.ndarray:
    """Hash each n-gram, where ``columns[i]`` holds the i-th character of every n-gram."""
    hashes = np.ones(columns.shape[1], np.uint64)
    for characters in columns:
        hashes += characters
        hashes *= np.uint64(HASH_BASE)
    return hashes.view(np.int64)


def _lookup_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_keys):
        return np.zeros(len(query_keys), np.intp), np.zeros(len(query_keys), bool)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == query_keys
