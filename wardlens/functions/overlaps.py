"""Pairwise intersection sizes for a tile of feature sets, computed with bit-sliced counters."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.functions.sparse import SparseRows

WORD_DTYPE = np.dtype("<u8")


@dataclass(frozen=True)
class BitmapIndex:
    """An inverted index from each of ``features`` to a bitmap of the sets that contain it.

    ``holders`` stores the bitmaps, with an empty last row for unknown features. ``everyone`` is
    their union, which marks the non-empty sets.
    """

    features: pa.Array
    holders: np.ndarray
    everyone: np.ndarray

    @classmethod
    def of(cls, sets: pa.ListArray) -> BitmapIndex:
        encoded = sets.flatten().dictionary_encode()
        rows = SparseRows.from_arrow(sets).entry_rows
        bitmaps = np.zeros(
            (len(encoded.dictionary) + 1, len(sets) // 64 + 1), WORD_DTYPE
        )
        np.add.at(
            bitmaps, (encoded.indices.to_numpy(), rows >> 6), 1 << np.uint64(rows & 63)
        )
        return cls(encoded.dictionary, bitmaps, np.bitwise_or.reduce(bitmaps))

    def overlaps(self, queries: pa.ListArray) -> OverlapCounts:
        """Return the size of each query's intersection with each non-empty set."""
        unknown_code = len(self.features)
        query_rows = SparseRows.from_arrow(queries)
        codes = (
            pc.index_in(queries.flatten(), self.features)
            .fill_null(unknown_code)
            .to_numpy()
        )
        sizes = query_rows.sizes
        bit_lengths = np.frexp(query_rows.sizes)[1]
        bit_planes = np.zeros(
            (bit_lengths.max(), len(queries), len(self.everyone)), WORD_DTYPE
        )
        for bit_length in np.unique(bit_lengths[sizes > 0]):
            rows = np.flatnonzero(bit_lengths == bit_length)
            positions = np.arange(sizes[rows].max())[:, None]
            padded = codes.take(query_rows.offsets[rows] + positions, mode="clip")
            padded[positions >= sizes[rows]] = unknown_code
            for plane, bits in zip(
                bit_planes,
                _carry_save_sum(self.holders.take(indices, 0) for indices in padded),
            ):
                plane[rows] = bits
        return OverlapCounts(bit_planes, self.everyone)


@dataclass(frozen=True)
class OverlapCounts:
    """Bit-sliced counts, indexed by bit plane (least significant first), query and word of 64 sets."""

    digits: np.ndarray
    everyone: np.ndarray

    def at_least(self, thresholds: np.ndarray) -> np.ndarray:
        """Return, for each query, a bitmap of the sets whose count is at least its threshold."""
        thresholds = np.clip(thresholds, 0, 1 << len(self.digits)).astype(WORD_DTYPE)[
            :, None
        ]
        matches = ~np.zeros(self.digits.shape[1:], WORD_DTYPE)
        for plane in self.digits:
            zero_bit_mask = (thresholds & 1) - 1
            matches = (matches & plane) | ((matches | plane) & zero_bit_mask)
            thresholds >>= 1
        return matches & (thresholds - 1) & self.everyone

    def kth_largest(self, k: int) -> np.ndarray:
        """Return each query's k-th largest count, or 0 if there are fewer than k sets."""
        counts = np.zeros(self.digits.shape[1], int)
        for bit_position in reversed(range(len(self.digits))):
            n_matches = np.bitwise_count(
                self.at_least(counts + (1 << bit_position))
            ).sum(axis=1)
            counts[n_matches >= k] += 1 << bit_position
        return counts

    def pick(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query indices, set indices, counts) for the bits set in ``mask``."""
        words = np.flatnonzero(mask != 0)
        is_set = np.unpackbits(mask.take(words).view(np.uint8), bitorder="little").view(
            bool
        )
        positions, bits = np.divmod(np.flatnonzero(is_set), 64)
        words = words[positions]
        counts = np.zeros(len(bits), WORD_DTYPE)
        for bit_position, plane in enumerate(self.digits):
            counts |= (plane.take(words) >> bits.astype(WORD_DTYPE) & 1) << bit_position
        rows, columns = np.divmod(64 * words + bits, 64 * mask.shape[1])
        return rows, columns, counts


def _carry_save_sum(terms: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Return the bit planes of the per-bit sum of ``terms``, using in-place carry-save addition."""
    pending: list[list[np.ndarray]] = []

    def add(bits: np.ndarray, bit_position: int) -> None:
        if bit_position == len(pending):
            pending.append([])
        if len(pending[bit_position]) < 2:
            pending[bit_position].append(bits)
            return
        total, carry = pending[bit_position]
        carry ^= total
        total ^= bits
        bits ^= carry
        carry |= total
        carry ^= bits
        pending[bit_position] = [bits]
        add(carry, bit_position + 1)

    for term in terms:
        add(term, 0)
    for bit_position, operands in enumerate(pending):
        if len(operands) == 2:
            add(np.zeros_like(operands[0]), bit_position)
    return [plane for (plane,) in pending]
