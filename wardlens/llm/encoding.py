"""Encode text to token ids with a ``tokenizers`` file, caching frequent words on each worker."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardlens.llm.frames import configure_text_processing
from wardlens.llm.text import (
    lengths_to_offsets,
    unpack_binary_column,
    positions,
    iter_batch_slices,
    pack_binary_column,
)
from wardlens.storage import read_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
REMEMBERED_WORDS = 500_000
REMEMBERED_IDS = 4_000_000
ENCODED_BYTES = 2 << 20
WORDS_PER_CALL = 2048
WORDS_PER_PHRASE = 64


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Broadcast[Encoder]:
    """Broadcast an encoder for a tokenizer file, defaulting to the one in ``$TOKENIZER_DIR``."""
    if tokenizer_path is None:
        tokenizer_path = (
            f"file:{Path(os.environ['TOKENIZER_DIR'], DEFAULT_TOKENIZER).resolve()}"
        )
    configure_text_processing(spark)
    return spark.sparkContext.broadcast(
        Encoder(read_bytes(spark, tokenizer_path).decode())
    )


class Encoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across word boundaries, and most words repeat. Texts are
    therefore split into words, and only cache misses are sent to the tokenizer. When the cache is
    full, the least frequently used half is evicted. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self.by_word = _respects_word_boundaries(config) and _has_one_char_per_byte(
            config
        )
        self._token_bytes = _token_bytes(config) if self.by_word else None
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, "<u4")
        self._lengths, self._uses = np.zeros((2, 0), np.int32)
        self._starts = lengths_to_offsets(self._lengths)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each UTF-8 encoded text."""
        lengths = np.zeros(len(texts), np.int64)
        for batch_slice in iter_batch_slices(texts, ENCODED_BYTES):
            cache_idx, offsets = self._look_up(texts[batch_slice])
            lengths[batch_slice] = np.diff(
                lengths_to_offsets(self._lengths[cache_idx])[offsets]
            )
        return lengths

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each UTF-8 encoded text."""
        for batch_slice in iter_batch_slices(texts, ENCODED_BYTES):
            cache_idx, offsets = self._look_up(texts[batch_slice])
            for start, end in pairwise(offsets):
                text_cache_idx = cache_idx[start:end]
                yield self._ids[
                    positions(
                        self._starts[text_cache_idx], self._lengths[text_cache_idx]
                    )
                ]

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache index and each text's word offsets, caching any new words."""
        if len(self._words) > REMEMBERED_WORDS or len(self._ids) > REMEMBERED_IDS:
            self._forget_rare_words()
        data, text_offsets = unpack_binary_column(texts, np.uint8)
        is_boundary = (
            _find_word_boundaries(data)
            if self.by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_binary_column(data, word_offsets).dictionary_encode()
        # Probing this batch's dictionary with the cached words uses far less memory than a persistent index.
        dictionary_idx = pc.index_in(self._words, words.dictionary)
        cache_idx = np.full(len(words.dictionary), -1, np.int32)
        cache_idx[dictionary_idx.drop_null()] = pc.indices_nonzero(
            dictionary_idx.is_valid()
        )
        is_miss = cache_idx < 0
        cache_idx[is_miss] = self._remember(words.dictionary.filter(is_miss))
        self._uses[cache_idx] += 1
        return cache_idx[words.indices.to_numpy()], np.searchsorted(
            word_offsets, text_offsets
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        cache_idx = len(self._words) + np.arange(len(words))
        ids, lengths = [self._ids], [self._lengths]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words.slice(start, WORDS_PER_CALL).to_numpy(zero_copy_only=False)
            new_ids, new_lengths = self._encode(
                [word.decode(errors="replace") for word in batch]
            )
            ids.append(new_ids)
            lengths.append(new_lengths)
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)
        self._starts = lengths_to_offsets(self._lengths)
        self._uses = np.pad(self._uses, (0, len(words)))
        self._words = pa.concat_arrays([self._words, words])
        return cache_idx

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count of each word.

        The tokenizer's per-text overhead is as high as the cost of encoding a word. To amortise it,
        words are concatenated into phrases wherever they meet at a word boundary, and the ids are
        split back into words using the tokens' byte lengths.
        """
        if not self.by_word:
            return self._encode_each(words)
        data, offsets = unpack_binary_column(pa.array(words, pa.binary()), np.uint8)
        can_concat = _find_word_boundaries(data)[offsets[:-1]]
        can_concat[::WORDS_PER_PHRASE] = False
        phrase_ranges = pairwise([*np.flatnonzero(~can_concat), len(words)])
        ids, _ = self._encode_each(
            ["".join(words[start:end]) for start, end in phrase_ranges]
        )
        return ids, np.int32(
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            )
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), np.int32
        )

    def _forget_rare_words(self) -> None:
        """Evict the words seen in the fewest batches, and halve the counts so that old usage decays."""
        keep_idx = np.argsort(-self._uses, kind="stable")[: REMEMBERED_WORDS // 2]
        keep_idx = keep_idx[np.cumsum(self._lengths[keep_idx]) <= REMEMBERED_IDS // 2]
        self._ids = self._ids[
            positions(self._starts[keep_idx], self._lengths[keep_idx])
        ]
        self._words, self._lengths = self._words.take(keep_idx), self._lengths[keep_idx]
        self._starts, self._uses = (
            lengths_to_offsets(self._lengths),
            self._uses[keep_idx] // 2,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether no token can span a word boundary or depend on text beyond one."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", ())
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any({*token["content"]} & {*" \n.,"} for token in added_tokens)
    )


def _has_one_char_per_byte(config: dict) -> bool:
    """Return whether the vocabulary's token strings have exactly one character per input byte."""
    model = config["model"]
    return (
        "merges" in model
        and not model.get("continuing_subword_prefix")
        and not model.get("end_of_word_suffix")
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and all(token["content"].isascii() for token in config.get("added_tokens", ()))
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    added_tokens = {
        token["content"]: token["id"] for token in config.get("added_tokens", ())
    }
    vocabulary = config["model"]["vocab"] | added_tokens
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return byte_lengths


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces or newlines after non-whitespace, and periods or commas after a-z."""
    is_boundary = np.zeros(len(data) + 1, bool)
    current, previous = data[2:], data[1:-1]
    at_whitespace = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    at_punctuation = ((current == ord(".")) | (current == ord(","))) & (
        previous - ord("a") < 26
    )
    is_boundary[2 : len(data)] = at_whitespace | at_punctuation
    multibyte_idx = np.flatnonzero(at_whitespace & (previous >= 0x80))
    is_boundary[multibyte_idx + 2] = ~_unicode_whitespace_suffix_table()[
        data[multibyte_idx], data[multibyte_idx + 1]
    ]
    return is_boundary


@cache
def _unicode_whitespace_suffix_table() -> np.ndarray:
    """Return a lookup table of the byte pairs that can end a non-ASCII whitespace character."""
    is_suffix = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(0x80, 0x3001))):
        is_suffix[tuple(character.encode()[-2:])] = True
    return is_suffix
