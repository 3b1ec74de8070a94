"""Array views of a batch of texts, for use inside tasks.

Texts are handled a few at a time and never cut, so a task's memory follows its longest text.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache, cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

SPACE, SYMBOL, DIGIT, MARK, LETTER = range(5)

# An odd base for polynomial hashes, and the multipliers of the SplitMix64 finaliser.
HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class WordSpans(NamedTuple):
    """Where words start and end; those of text ``i`` are ``bounds[i]`` up to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBatch:
    """The lower-cased code points of several texts, end to end, each followed by a line feed."""

    def __init__(self, texts: Sequence[bytes]):
        decoded = [text.decode(errors="replace") for text in texts]
        codes = np.frombuffer("\n".join([*decoded, ""]).encode("utf-32-le"), "<u4")
        lower_case, kinds = _build_character_tables()
        self.bounds = lengths_to_offsets([len(text) + 1 for text in decoded])
        self.codes = lower_case[codes]
        self.kinds = kinds[codes]

    def words(self, least_kind: int) -> WordSpans:
        """The longest runs of characters of kind ``least_kind`` or above."""
        edges = np.flatnonzero(np.diff(self.kinds >= least_kind, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return WordSpans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch of characters, whatever its position."""
        sums, inverse_powers = self._prefix_sums
        return (sums[ends] - sums[starts]) * inverse_powers[starts]

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = _compute_hash_powers(
            max(2, len(self.codes) // SLICE_BYTES + 1) * SLICE_BYTES
        )
        sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.multiply(self.codes + 1, powers[: len(self.codes)], out=sums[1:])
        return np.cumsum(sums, out=sums), inverse_powers


def iter_batch_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of ``texts`` that hold about ``limit`` bytes each.

    Allocators keep freed memory, which a worker would then hold while it lies idle, so both
    Arrow's and the system's are asked to give it back.
    """
    marks = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] // limit
    firsts = np.flatnonzero(np.diff(marks, prepend=-1)).tolist()
    for first, end in pairwise([*firsts, len(texts)]):
        yield slice(first, end)
        pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit numbers in which every bit depends on all others."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each position, the number of the run that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given runs, one run after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers packed in a binary column, and the bounds of each row among them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    bounds = np.frombuffer(offsets, width, column.offset + len(column) + 1)[
        column.offset :
    ]
    values = np.frombuffer(memoryview(data or b"")[bounds[0] : bounds[-1]], dtype)
    return values, (bounds - bounds[0]).astype(np.int64) // values.itemsize


def pack_binary_column(
    values: np.ndarray, bounds: np.ndarray | None = None
) -> pa.Array:
    """A binary column that packs each run of ``values``, or each row if it is a matrix."""
    if bounds is None:
        bounds = np.arange(len(values) + 1) * values.shape[1]
    buffers = (
        (bounds * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values).ravel(),
    )
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
    )


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """By code point: its lower-case form, and its kind."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = codes.view("U1")
    kinds = np.full(len(codes), SYMBOL, np.uint8)
    kinds[np.strings.isspace(characters)] = SPACE
    kinds[np.strings.isnumeric(characters)] = DIGIT
    kinds[
        [code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"]
    ] = MARK
    kinds[np.strings.isalpha(characters)] = LETTER
    capitals = np.flatnonzero(np.strings.istitle(characters))
    lower_case = codes.copy()
    lower_case[capitals] = [ord(chr(code).lower()[0]) for code in capitals]
    return lower_case, kinds


@lru_cache(maxsize=1)
def _compute_hash_powers(count: int) -> tuple[np.ndarray, ...]:
    bases = (HASH_BASE, pow(HASH_BASE, -1, 2**64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)
