"""Table-backed Kneser-Ney character models, for models too large to broadcast.

Spark estimates the table from the full n-gram counts. Each block of texts then joins on hash keys
to fetch only the entries its n-grams can back off to. Scores match those of the full models exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from wardlens.llm.frames import spill_to_storage, to_utf8_bytes
from wardlens.llm.kneser_ney import (
    ALPHABET_SIZE,
    DISCOUNT_RANGE,
    GRAM_SLICE_BYTES,
    CharacterModel,
    extract_character_ngrams,
    compute_ngram_keys,
    get_lookup_keys,
)
from wardlens.llm.text import unpack_binary_column, iter_batch_slices

CHARACTER_BYTES = 4
# Each block fetches entries for every language, so this caps block size times language count.
LOOKUP_BYTES = 8 << 20

Scorer = Callable[[tuple[CharacterModel, ...], Sequence[bytes]], pa.StructArray]


class ModelTable(NamedTuple):
    """Character models for multiple languages, stored in one DataFrame.

    Each row of ``entries`` has a ``language`` index, a hash ``key`` and a ``value``. The value is
    the n-gram's log probability, or the log backoff weight if ``is_context`` is true.
    """

    entries: DataFrame
    n_languages: int
    order: int


def estimate_model_table(
    counts: DataFrame, languages: Sequence[str], order: int
) -> ModelTable:
    """Estimate one model per ``lang`` from its ``gram`` and ``count`` columns.

    This is the distributed equivalent of ``kneser_ney.estimate_model``. The joins have no hot keys,
    because each context or suffix matches at most one n-gram per letter.
    """
    suffix = F.substr("gram", F.lit(CHARACTER_BYTES + 1))
    counts_by_order = [counts]
    while len(counts_by_order) < order:
        counts_by_order.append(
            spill_to_storage(
                counts_by_order[-1].groupBy("lang", suffix.alias("gram")).count()
            )
        )

    entries, lower_order_probs = [], None
    for length, ngram_counts in enumerate(reversed(counts_by_order), 1):
        context = F.substring("gram", 1, (length - 1) * CHARACTER_BYTES)
        ngrams = ngram_counts.withColumns({"context": context, "suffix": suffix})
        contexts = spill_to_storage(_compute_context_stats(ngrams))
        if lower_order_probs is None:
            ngrams = ngrams.withColumn("shorter", F.lit(1 / ALPHABET_SIZE))
        else:
            ngrams = ngrams.join(lower_order_probs, ["lang", "suffix"])
        prob = F.expr("(count - discount) / total + backoff * shorter").alias("chance")
        probs = spill_to_storage(
            ngrams.join(contexts, ["lang", "context"]).select("lang", "gram", prob)
        )
        lower_order_probs = probs.selectExpr(
            "lang", "gram AS suffix", "chance AS shorter"
        )
        entries += [
            probs.select(
                "lang", F.lit(False), _hash_gram_column("gram", length), F.log("chance")
            ),
            contexts.select(
                "lang",
                F.lit(True),
                _hash_gram_column("context", length - 1),
                F.log("backoff"),
            ),
        ]
    table = reduce(lambda a, b: a.union(b), entries).toDF(
        "language", "is_context", "key", "value"
    )
    language_index = F.array_position(F.lit(list(languages)), F.col("language")) - 1
    indexed = table.withColumn("language", language_index.cast("short"))
    return ModelTable(spill_to_storage(indexed), len(languages), order)


def score_by_join(
    rows: DataFrame, table: ModelTable, score: Scorer, result_type: pa.StructType
) -> DataFrame:
    """Apply ``score`` using the models in ``table``, replacing ``text`` with the result in ``found``."""
    entries, n_languages, order = table

    def extract_lookup_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id in batch["block"].unique():
                texts = batch["text"].filter(pc.equal(batch["block"], block_id))
                keys = get_lookup_keys(
                    extract_character_ngrams(texts.to_pylist(), order).distinct
                )
                yield pa.record_batch(
                    {"block": pa.repeat(block_id, len(keys)), "key": keys}
                )

    def score_block(block: pa.Table, block_entries: pa.Table) -> pa.Table:
        models = tuple(
            _model(block_entries, language) for language in range(n_languages)
        )
        scores = score(models, block["text"].to_pylist())
        return block.drop_columns(["block", "text"]).append_column("found", scores)

    blocks = _assign_blocks(rows, min(GRAM_SLICE_BYTES, LOOKUP_BYTES // n_languages))
    lookup_keys = blocks.select("block", "text").mapInArrow(
        extract_lookup_keys, "block BIGINT, key BIGINT"
    )
    # Force a sort-merge join: Spark cannot estimate how many keys a few texts produce, and must not
    # broadcast them.
    matched_entries = lookup_keys.join(entries.hint("merge"), "key")
    schema = StructType(
        [*rows.drop("text").schema, StructField("found", from_arrow_type(result_type))]
    )
    return (
        blocks.groupBy("block")
        .cogroup(matched_entries.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def _compute_context_stats(ngrams: DataFrame) -> DataFrame:
    """Compute ``total``, ``discount`` and ``backoff`` per ``lang`` and ``context`` for one order."""
    n1, n2 = (F.count_if(F.col("count") == frequency) for frequency in (1, 2))
    min_discount, max_discount = map(F.lit, DISCOUNT_RANGE)
    discount = F.least(
        F.greatest((n1 + 1) / (n1 + 2 * n2 + 2), min_discount), max_discount
    )
    return (
        ngrams.groupBy("lang", "context")
        .agg(F.sum("count").alias("total"), F.count("*").alias("followers"))
        .join(
            F.broadcast(ngrams.groupBy("lang").agg(discount.alias("discount"))), "lang"
        )
        .withColumn("backoff", F.expr("discount * followers / total"))
    )


def _hash_gram_column(column: str, length: int) -> Column:
    def hash_batch(ngrams: pa.Array) -> pa.Array:
        characters, _ = unpack_binary_column(ngrams, np.uint32)
        return pa.array(compute_ngram_keys(characters.reshape(len(ngrams), length)))

    return F.arrow_udf(hash_batch, "long")(column)


def _assign_blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Encode ``text`` as bytes and add a ``block`` id, persisted so that ids are stable across reads."""

    def split_into_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], block_bytes):
                block = batch[row_slice]
                yield block.set_column(
                    0, "block", pa.repeat(block["block"][0], len(block))
                )

    texts = rows.withColumn("text", to_utf8_bytes())
    with_ids = texts.select(F.monotonically_increasing_id().alias("block"), "*")
    return spill_to_storage(with_ids.mapInArrow(split_into_blocks, with_ids.schema))


def _model(entries: pa.Table, language: int) -> CharacterModel:
    language_entries = entries.filter(pc.equal(entries["language"], language)).sort_by(
        "key"
    )
    keys, values, is_context = (
        language_entries[name].to_numpy() for name in ("key", "value", "is_context")
    )
    return CharacterModel(
        keys[~is_context], values[~is_context], keys[is_context], values[is_context]
    )
