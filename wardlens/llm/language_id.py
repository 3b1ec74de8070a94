"""Language identification using one Kneser-Ney character n-gram model per language.

Each text is assigned the language whose model has the lowest cross-entropy in bits per character.
N-grams are counted over the whole corpus, except for a small holdout set used to calibrate the
confidence scores and the threshold for rejecting unknown languages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wardlens.llm.frames import (
    configure_text_processing,
    spill_to_storage,
    to_utf8_bytes,
)
from wardlens.llm.gram_tables import ModelTable, estimate_model_table, score_by_join
from wardlens.llm.kneser_ney import (
    GRAM_SLICE_BYTES,
    CharacterModel,
    update_ngram_counts,
    extract_character_ngrams,
    compute_cross_entropies,
    estimate_model,
)
from wardlens.llm.text import (
    unpack_binary_column,
    iter_batch_slices,
    pack_binary_column,
)
from wardlens.session import run_concurrently

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_CALIBRATION_SHARE = 1 / 8
GRAMS_PER_TASK = 1_000_000
# Cross-entropy variance decreases with text length, up to about this many characters.
STABLE_TEXT_LENGTH = 200

MEASUREMENT_TYPE = pa.struct({"length": pa.int64(), "bits": pa.list_(pa.float64())})
PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "cross_entropy": pa.float64(),
        "rejected": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their calibration parameters.

    ``sharpness`` scales cross-entropy differences into log odds. A text is rejected if its
    cross-entropy exceeds the language's ``usual_bits`` by more than ``tolerance``, which is relaxed
    for short texts. Models too large to broadcast are stored in ``table`` instead of ``models``.
    """

    order: int
    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    usual_bits: np.ndarray
    tolerance: float = math.inf
    sharpness: float = 1.0
    table: ModelTable | None = None

    def measure(self, texts: Sequence[bytes]) -> pa.StructArray:
        ngrams = extract_character_ngrams(texts, self.order)
        bits = pa.array(
            list(compute_cross_entropies(self.models, ngrams)),
            MEASUREMENT_TYPE["bits"].type,
        )
        return pa.StructArray.from_arrays(
            [np.diff(ngrams.bounds), bits], type=MEASUREMENT_TYPE
        )

    def identify(self, texts: Sequence[bytes]) -> pa.StructArray:
        if not self.models:
            return pa.array(
                [(UNDETERMINED, 0.0, None, True)] * len(texts), PREDICTION_TYPE
            )
        ngrams = extract_character_ngrams(texts, self.order)
        bits = compute_cross_entropies(self.models, ngrams)
        lengths = np.diff(ngrams.bounds)
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        is_empty = lengths == 0
        probabilities = np.exp(
            _compute_log_posteriors(bits, lengths, self.sharpness).max(axis=1)
        )
        fields = (
            np.where(
                is_empty, UNDETERMINED, np.array(self.languages, object)[best_idx]
            ),
            np.where(is_empty, 0.0, probabilities),
            pa.array(min_bits, mask=is_empty),
            is_empty
            | (
                _compute_excess_bits(min_bits, lengths, self.usual_bits[best_idx])
                > self.tolerance
            ),
        )
        return pa.StructArray.from_arrays(fields, type=PREDICTION_TYPE)

    def calibrated(
        self,
        bits: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        rejection_rate: float,
    ) -> LanguageIdentifier:
        """Fit ``sharpness`` by maximum likelihood and ``tolerance`` as a conformal quantile."""
        label_idx = np.arange(len(labels)), labels
        # Soft targets, as in Platt scaling, prevent overconfidence when the sample has no errors.
        targets = np.full(bits.shape, 1 / (len(labels) + 2) / bits.shape[1])
        targets[label_idx] += 1 - 1 / (len(labels) + 2)
        sharpness = max(
            np.geomspace(0.01, 10, 61),
            key=lambda value: (
                targets * _compute_log_posteriors(bits, lengths, value)
            ).sum(),
        )
        is_correct = bits.argmin(axis=1) == labels
        baseline_bits = self.usual_bits.copy()
        for lang_idx in np.unique(labels[is_correct]):
            baseline_bits[lang_idx] = np.median(
                bits[is_correct & (labels == lang_idx), lang_idx]
            )
        excess = np.append(
            np.sort(
                _compute_excess_bits(bits[label_idx], lengths, baseline_bits[labels])[
                    is_correct
                ]
            ),
            np.inf,
        )
        tolerance = excess[math.ceil((1 - rejection_rate) * len(excess)) - 1]
        return replace(
            self, usual_bits=baseline_bits, tolerance=tolerance, sharpness=sharpness
        )


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    broadcast_grams: int = 1_000_000,
    calibration_documents: int = 500,
    rejection_rate: float = 0.01,
) -> LanguageIdentifier:
    """Train a model for each non-null ``lang`` on the full ``text`` of its rows.

    No n-grams are pruned. Models with at most ``broadcast_grams`` distinct n-grams in total are
    broadcast; larger ones are estimated as a table and joined, which gives the same scores.

    About ``calibration_documents`` per language, capped at one eighth, are held out to calibrate
    the scores and a threshold that rejects ``rejection_rate`` of in-language texts. If the holdout
    set is too small, the threshold is disabled. Languages whose texts contain no letters are
    skipped. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    if order < 1 or not 0 < rejection_rate < 1:
        raise ValueError(
            "the order must be positive, and the rejection rate between 0 and 1"
        )
    configure_text_processing(docs.sparkSession)
    labelled_df = docs.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    doc_counts_df = spill_to_storage(
        labelled_df.groupBy("lang").agg(F.count("*").alias("size"))
    )
    all_languages = sorted(row.lang for row in doc_counts_df.take(MAX_LANGUAGES + 1))
    if len(all_languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    # Split on a hash of the text so duplicates cannot leak between training and calibration.
    hashed_df = labelled_df.withColumn("draw", F.xxhash64("text")).join(
        F.broadcast(doc_counts_df), "lang"
    )
    holdout_size = F.least(
        F.floor(F.col("size") * MAX_CALIBRATION_SHARE), F.lit(calibration_documents)
    )
    is_holdout = F.pmod("draw", "size") < holdout_size
    counts = _count_ngrams(hashed_df.where(~is_holdout), order)
    ngrams_per_lang = dict(counts.groupBy("lang").count().collect())
    languages = tuple(name for name in all_languages if name in ngrams_per_lang)
    identifier = LanguageIdentifier(
        order, languages, (), np.full(len(languages), np.nan)
    )
    if sum(ngrams_per_lang.values()) <= broadcast_grams or not languages:
        models = run_concurrently(
            docs.sparkSession, partial(_fit_language_model, counts), languages
        )
        identifier = replace(identifier, models=tuple(models))
    else:
        identifier = replace(
            identifier, table=estimate_model_table(counts, languages, order)
        )

    holdout_df = hashed_df.where(is_holdout).select("draw", "lang", "text")
    scored_df = _apply_identifier(
        holdout_df, identifier, LanguageIdentifier.measure, MEASUREMENT_TYPE
    )
    calibration_rows = [
        (row.found.bits, row.found.length, languages.index(row.lang))
        for row in sorted(scored_df.distinct().collect())
        if row.found.length and row.lang in languages
    ]
    if not calibration_rows:
        return identifier
    return identifier.calibrated(*map(np.array, zip(*calibration_rows)), rejection_rate)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` for each row.

    ``lang_pred`` is the trained language with the lowest ``cross_entropy`` in bits per character
    over the full text, with ties broken alphabetically. ``score`` is the probability that the
    prediction is correct, given that the text is in a trained language. ``rejected`` flags texts
    that are probably in an unknown language.

    Null texts and texts without letters are labelled ``und``, scored 0 and rejected, as are all
    texts if no language was trained. Predictions depend only on the text, so duplicate rows get
    identical results. Empty input returns an empty DataFrame.
    """
    texts_df = docs.select("doc_id", "text")
    predictions_df = _apply_identifier(
        texts_df, identifier, LanguageIdentifier.identify, PREDICTION_TYPE
    )
    return predictions_df.select("doc_id", "found.*")


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` per ``lang`` and ``gram``, pre-aggregated map-side before the shuffle."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = {}
        empty_counts = (np.zeros((0, order), np.uint32), np.zeros(0))

        def flush() -> Iterator[pa.RecordBatch]:
            while counts_by_lang:
                lang, (ngrams, counts) = counts_by_lang.popitem()
                columns = [
                    pa.repeat(lang, len(ngrams)),
                    pack_binary_column(ngrams),
                    counts.astype(np.int64),
                ]
                yield pa.record_batch(columns, ["lang", "gram", "count"])

        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                counts_by_lang[lang] = update_ngram_counts(
                    texts, *counts_by_lang.get(lang, empty_counts)
                )
            if (
                sum(len(counts) for _, counts in counts_by_lang.values())
                > GRAMS_PER_TASK
            ):
                yield from flush()
        yield from flush()

    texts_df = docs.select("lang", to_utf8_bytes().alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        count_partition, "lang STRING, gram BINARY, count BIGINT"
    )
    return spill_to_storage(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )


def _fit_language_model(counts: DataFrame, lang: str) -> CharacterModel:
    """Fit one language's model from its n-gram counts, which must fit in driver memory."""
    lang_counts = counts.where(F.col("lang") == lang).select("gram", "count").toArrow()
    ngrams, _ = unpack_binary_column(lang_counts["gram"], np.uint32)
    return estimate_model(
        ngrams.reshape(len(lang_counts), -1), lang_counts["count"].to_numpy()
    )


def _apply_identifier(
    df: DataFrame,
    identifier: LanguageIdentifier,
    method: Callable,
    result_type: pa.StructType,
) -> DataFrame:
    """Replace ``text`` with a ``found`` column holding the result of the identifier's ``method``."""
    configure_text_processing(df.sparkSession)
    if identifier.table is None:
        result_col = _build_identifier_column(
            df.sparkSession, partial(method, identifier), result_type
        )
        return df.withColumn("found", result_col).drop("text")
    base_identifier = replace(identifier, table=None)

    def score_texts(
        models: tuple[CharacterModel, ...], texts: Sequence[bytes]
    ) -> pa.StructArray:
        return method(replace(base_identifier, models=models), texts)

    return score_by_join(df, identifier.table, score_texts, result_type)


def _build_identifier_column(
    spark: SparkSession, method: Callable, result_type: pa.StructType
) -> Column:
    """Broadcast ``method`` with its bound identifier and apply it to ``text`` as an Arrow UDF."""
    broadcast_method = spark.sparkContext.broadcast(method)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            broadcast_method.value(texts[rows].to_pylist())
            for rows in iter_batch_slices(texts, GRAM_SLICE_BYTES)
        ]
        return pa.chunked_array(chunks, result_type).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(result_type))(to_utf8_bytes())


def _compute_log_posteriors(
    bits: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    log_odds = -sharpness * np.sqrt(lengths)[:, None] * bits
    return log_odds - np.logaddexp.reduce(log_odds, axis=1, keepdims=True)


def _compute_excess_bits(
    bits: np.ndarray, lengths: np.ndarray, baseline_bits: np.ndarray
) -> np.ndarray:
    return (bits - baseline_bits) * np.sqrt(lengths / (lengths + STABLE_TEXT_LENGTH))
