"""Pack documents into training sequences using online sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) keeps open
windows evenly distributed across fill levels, so most documents quickly find an exact fit.
Each task tokenizes and packs its partition as a stream; neither texts nor token ids are shuffled.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardlens.llm.encoding import broadcast_encoder
from wardlens.llm.frames import to_utf8_bytes

TOKEN_ID_BYTES = 4
SEQUENCE_NUMBER_BITS = 32
TOKENS_PER_BATCH = 1 << 18
PIECE_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"), pa.int64()
    )
    | {"token_ids": pa.binary()}
)


class DocumentPiece(NamedTuple):
    """A contiguous slice of a document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes

    def part(self, start: int, end: int) -> DocumentPiece:
        ids = self.token_ids[start * TOKEN_ID_BYTES : end * TOKEN_ID_BYTES]
        return DocumentPiece(
            self.doc_id,
            self.start + start,
            len(ids) // TOKEN_ID_BYTES,
            self.doc_tokens,
            ids,
        )


def pack_documents(
    docs: DataFrame,
    window: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
    max_padding: int = 16,
    max_open: int = 8192,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, placing each token exactly once.

    Each document is its tokenized ``text`` followed by ``end_id``. The result has one row per piece:
    ``doc_id``, ``start`` (position in the document), ``length``, ``doc_tokens`` (document length),
    ``sequence_id`` (unique but not consecutive), ``offset`` (position in the sequence, with no gaps
    between pieces), and ``token_ids`` as little-endian unsigned 32-bit integers.

    Long documents are split into full windows, and the remainder is packed like a short document.
    At the end of a partition, or once ``max_open`` windows are open, the emptiest windows are split
    to fill gaps larger than ``max_padding`` in the others, leaving at most one short sequence.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates
    and rows with a null id. Ties between fill levels go to the fullest window. Empty input returns
    no pieces. Rows are sorted by id within each partition, so task retries produce the same output.
    """
    if window < 1 or max_open < 1 or max_padding < 0:
        raise ValueError(
            "window and max_open must be positive, and max_padding not negative"
        )
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    eos_bytes = end_id.to_bytes(TOKEN_ID_BYTES, "little")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[DocumentPiece]:
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.value.ids(batch["text"])
            ):
                yield DocumentPiece(
                    doc_id, 0, len(ids) + 1, len(ids) + 1, ids.tobytes() + eos_bytes
                )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = pack_stream(encode(batches), window, max_padding, max_open)
        indexed_sequences = enumerate(
            sequences, TaskContext.get().partitionId() << SEQUENCE_NUMBER_BITS
        )
        for chunk in batched(indexed_sequences, max(1, TOKENS_PER_BATCH // window)):
            yield _to_record_batch(chunk)

    texts_df = docs.select(F.col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    return texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, from_arrow_schema(PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length`` and ``token_ids`` padded to ``window``.

    Sequences whose length is a power of two already have a valid batch shape and are not padded.
    """
    sorted_ids = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))[
        "token_ids"
    ]
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(sorted_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "token_ids"
        ),
    )
    padded_size = F.expr(
        f"int({TOKEN_ID_BYTES} * if(bit_count(length) = 1, length, {window}))"
    )
    padding = F.lit(padding_id.to_bytes(TOKEN_ID_BYTES, "little"))
    return sequences_df.withColumn(
        "token_ids", F.rpad("token_ids", padded_size, padding)
    )


def pack_stream(
    documents: Iterable[DocumentPiece], window: int, max_padding: int, max_open: int
) -> Iterator[list[DocumentPiece]]:
    """Pack a stream of documents, yielding each sequence as soon as it is complete."""
    windows = OpenWindows(window)
    for document in documents:
        for start in range(0, document.length, window):
            if full_window := windows.place(document.part(start, start + window)):
                yield full_window
        if windows.n_open >= max_open:
            yield from windows.close(max_padding)
    yield from windows.close(max_padding)


class OpenWindows:
    """Partially filled windows (open bins) and a histogram of their fill levels."""

    def __init__(self, size: int):
        self.size = size
        self.n_open = 0
        self.counts = np.zeros(size, np.int32)
        self.by_level: dict[int, list[list[DocumentPiece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level that minimises the sum of squared counts; 0 opens a new window."""
        max_level = self.size - length
        candidate_counts = self.counts[: max_level + 1]
        cost_delta = np.where(candidate_counts > 0, 1 - 2 * candidate_counts, np.inf)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * self.counts[length:] + 1
        return max_level - int(cost_delta[::-1].argmin())

    def place(self, piece: DocumentPiece) -> list[DocumentPiece] | None:
        """Add a piece to the best window, and return that window if it is now full."""
        level = self.best_level(piece.length)
        pieces = self._take(level) if level else []
        pieces.append(piece)
        level += piece.length
        if level == self.size:
            return pieces
        self.by_level[level].append(pieces)
        self.counts[level] += 1
        self.n_open += 1
        return None

    def close(self, max_padding: int) -> Iterator[list[DocumentPiece]]:
        """Flush all open windows, filling the fullest with tokens taken from the emptiest."""
        levels = np.repeat(np.arange(self.size), self.counts).tolist()
        windows = deque(map(self._take, levels))
        while windows:
            pieces = windows.pop()
            gap = self.size - sum(piece.length for piece in pieces)
            while gap > max_padding and windows:
                moved_piece = windows[0].pop()
                if moved_piece.length > gap:
                    windows[0].append(moved_piece.part(gap, moved_piece.length))
                elif not windows[0]:
                    windows.popleft()
                pieces.append(moved_piece.part(0, gap))
                gap -= pieces[-1].length
            yield pieces

    def _take(self, level: int) -> list[DocumentPiece]:
        self.counts[level] -= 1
        self.n_open -= 1
        return self.by_level[level].pop()


def _to_record_batch(
    sequences: Iterable[tuple[int, list[DocumentPiece]]],
) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in sequences:
        offset = 0
        for doc_id, start, length, doc_tokens, token_ids in pieces:
            rows.append(
                (doc_id, start, length, doc_tokens, sequence_id, offset, token_ids)
            )
            offset += length
    return pa.record_batch(list(zip(*rows)), schema=PIECE_SCHEMA)
