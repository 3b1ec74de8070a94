import json
import math
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    plain_ids,
    generate_text,
    tokenizer_path,
)
from tests.support import collect_sorted_rows
from wardlens.llm import encoding
from wardlens.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎  　.,'!aZ9éà…日😀",
    *("'s", "'ll", "  ", "word", "...", "<|endoftext|>"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed % 30, 3 * (seed % 30)) for seed in range(40)),
    generate_text(0, 60_000),
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def named_encoder(request):
    return request.param, encoding.Encoder(
        Path(tokenizer_path(request.param)).read_text()
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(named_encoder, texts):
    name, encoder = named_encoder
    column = pa.array([b"skipped", *map(str.encode, texts)])[1:]
    expected = [plain_ids(text, name) for text in texts]
    assert [ids.tolist() for ids in encoder.ids(column)] == expected
    assert encoder.lengths(column).tolist() == list(map(len, expected))


@pytest.mark.parametrize("limit", ["REMEMBERED_WORDS", "REMEMBERED_IDS"])
def test_cache_eviction_does_not_change_token_ids(monkeypatch, limit):
    monkeypatch.setattr(encoding, limit, 20)
    monkeypatch.setattr(encoding, "ENCODED_BYTES", 100)
    texts = [generate_text(seed, 50) for seed in range(10)]
    actual = encoding.Encoder(Path(tokenizer_path()).read_text()).ids(
        pa.array(texts, pa.binary())
    )
    assert [ids.tolist() for ids in actual] == list(map(plain_ids, texts))


def test_frequent_word_stays_cached_while_rare_words_are_evicted(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 20)
    encoder = encoding.Encoder(Path(tokenizer_path()).read_text())
    encode_counts = Counter()
    original_encode = encoder._encode
    monkeypatch.setattr(
        encoder,
        "_encode",
        lambda words: encode_counts.update(words) or original_encode(words),
    )
    for i in range(200):
        encoder.lengths(pa.array([f"first{i} common last{i}"], pa.binary()))
    assert encode_counts[" common"] == 1 and len(encoder._words) <= 22


def test_invalid_utf8_is_encoded_as_replacement_characters():
    # Synthetic input: invalid and truncated byte sequences between ordinary words.
    texts = [b"one \xff two\xe6\x97 three", b"\xf0\x9f, four.\x80\nfive"]
    actual = encoding.Encoder(Path(tokenizer_path()).read_text()).ids(pa.array(texts))
    expected = [plain_ids(text.decode(errors="replace")) for text in texts]
    assert [ids.tolist() for ids in actual] == expected


def test_incomplete_byte_vocabulary_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(Path(tokenizer_path()).read_text())
    assert encoding.Encoder(json.dumps(tokenizer_config)).by_word
    tokenizer_config["model"] |= {"vocab": {"a": 0, "b": 1}, "merges": []}
    encoder = encoding.Encoder(json.dumps(tokenizer_config | {"added_tokens": []}))
    actual = encoder.ids(pa.array([b"a xb ab", b"x b"]))
    assert [ids.tolist() for ids in actual] == [[0, 1, 0, 1], [1]]


def test_histogram_statistics_match_raw_lengths(spark):
    lengths = sorted(len(plain_ids(text)) for text in TEXTS)
    histogram = length_histogram(documents(spark, [(None, text) for text in TEXTS]))
    rows = histogram.collect()
    assert {row.length: row.documents for row in rows} == Counter(lengths)
    for row in rows:
        assert row.truncated_tokens == sum(min(n, row.length) for n in lengths)
        assert row.longer_tokens == sum(n for n in lengths if n > row.length)
        assert row.quantile == sum(n <= row.length for n in lengths) / len(lengths)
        assert (row.total_documents, row.total_tokens) == (len(lengths), sum(lengths))

    quantiles = [0.0, 0.25, 0.5, 0.99, 1.0]
    assert sorted(length_quantiles(histogram, quantiles).collect()) == [
        (q, lengths[max(math.ceil(q * len(lengths)) - 1, 0)]) for q in quantiles
    ]
    for limit, truncated_docs, dropped_tokens, retained_tokens in collect_sorted_rows(
        truncated_totals(histogram, [0, 1, 77, 2048, 10**7])
    ):
        assert truncated_docs == sum(n > limit for n in lengths)
        assert (
            retained_tokens
            == sum(min(n, limit) for n in lengths)
            == sum(lengths) - dropped_tokens
        )


def test_empty_table_has_empty_histogram(spark):
    histogram = length_histogram(documents(spark, []))
    assert histogram.count() == truncated_totals(histogram, [5]).count() == 0
