import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, plain_ids, generate_text
from tests.support import collect_sorted_rows
from wardlens.llm.packing import (
    OpenWindows,
    DocumentPiece,
    assemble_sequences,
    pack_documents,
    pack_stream,
)
from wardlens.llm.queries import packed_pieces
from wardlens.storage import load_table


def blank(doc_id: int, length: int) -> DocumentPiece:
    return DocumentPiece(doc_id, 0, length, length, bytes(4 * length))


def get_sequence_lengths(pieces) -> list[int]:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


def test_placement_minimises_sum_of_squares():
    rng, windows, level_counts = random.Random(0), OpenWindows(20), Counter()

    def simulate_placement(level: int, length: int) -> Counter:
        return (
            level_counts
            - Counter([level])
            + Counter([level + length] * (level + length < 20))
        )

    for length in (rng.randint(1, 20) for _ in range(2000)):
        candidate_levels = [
            level for level in (0, *level_counts) if level + length <= 20
        ]
        expected_level = min(
            candidate_levels,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert windows.best_level(length) == expected_level
        windows.place(blank(0, length))
        level_counts = simulate_placement(expected_level, length)


@pytest.mark.parametrize("max_open", [50, 10_000])
def test_pack_stream_has_high_utilisation_and_preserves_token_count(max_open):
    rng = random.Random(1)
    lengths = [rng.randint(1, 700) for _ in range(5000)]
    sequences = list(pack_stream(map(blank, range(5000), lengths), 256, 2, max_open))
    sizes = [sum(piece.length for piece in pieces) for pieces in sequences]
    assert max(sizes) <= 256 and sum(sizes) == sum(lengths) > 0.99 * 256 * len(sizes)


def test_every_sample_token_is_in_exactly_one_piece(spark, medium_dir):
    pieces = packed_pieces(spark, medium_dir).collect()
    texts = (
        load_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    ids_by_doc = {
        doc_id: np.array([*plain_ids(text), 1], "<u4") for doc_id, text in texts
    }
    doc_offsets = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : doc_offsets[piece.doc_id]]
        )
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.99 * 2048


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    packed_df = pack_documents(documents(spark, rows), window=100, end_id=7)
    pieces = packed_df.collect()
    assert max(get_sequence_lengths(pieces)) == 100
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 100, 9).collect()
    }
    restored = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.frombuffer(sequences[piece.sequence_id].token_ids, "<u4")
        restored[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == {
        i: [*plain_ids(text), 7] * rows.count((i, text)) for i, text in rows
    }
    for row in sequences.values():
        padding = np.frombuffer(row.token_ids, "<u4")[row.length :].tolist()
        assert padding == [9] * (0 if row.length.bit_count() == 1 else 100 - row.length)


def test_packing_is_independent_of_row_order(spark):
    rows = [(seed, generate_text(seed, seed)) for seed in range(60)]
    forward_df, reversed_df = (
        documents(spark, ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    assert collect_sorted_rows(pack_documents(forward_df, 64)) == collect_sorted_rows(
        pack_documents(reversed_df, 64)
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).count() == 0
