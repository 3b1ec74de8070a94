"""Exact corpus token statistics, derived from a single histogram of encoded lengths.

Texts are encoded once and only counts per length are shuffled. A corpus of ``n`` tokens has at most
``sqrt(2n) + 1`` distinct lengths, so all downstream queries run on a small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.encoding import broadcast_encoder
from wardlens.llm.frames import to_utf8_bytes, with_prefix_sums
from wardlens.storage import materialize

LENGTH_RANGE_BITS = 8


def token_count(
    spark: SparkSession, text_col: str = "text", tokenizer_path: str | None = None
) -> Column:
    """Count the tokens in each full text, excluding special tokens; 0 if it is null or empty."""
    encoder = broadcast_encoder(spark, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.value.lengths(texts))

    return F.arrow_udf(count_tokens, "long")(to_utf8_bytes(text_col))


def length_histogram(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return one row per distinct encoded ``length`` of the ``text`` column.

    ``documents`` and ``tokens`` are the counts at that length, and ``longer_documents`` and
    ``longer_tokens`` are their suffix sums over all greater lengths. ``quantile`` is the fraction
    of documents of at most this length, and ``truncated_tokens`` is the corpus size if every
    document were truncated to it. ``total_documents`` and ``total_tokens`` are on every row.

    Duplicate rows are counted. Null and empty texts have length 0, long texts are encoded without
    truncation, and empty input gives an empty histogram.
    """
    length = token_count(docs.sparkSession, "text", tokenizer_path).alias("length")
    counts = docs.select(length).groupBy("length").agg(F.count("*").alias("documents"))
    counts = materialize(
        counts.withColumn("tokens", F.col("length") * F.col("documents"))
    )
    totals = counts.agg(F.sum("documents"), F.sum("tokens")).first()
    total_documents, total_tokens = (F.lit(total).cast("long") for total in totals)
    suffix_sum_columns = {"longer_documents": "documents", "longer_tokens": "tokens"}
    cumulative_counts = with_prefix_sums(
        counts, [], -F.col("length"), LENGTH_RANGE_BITS, suffix_sum_columns
    )
    return cumulative_counts.withColumns(
        {
            "quantile": (total_documents - F.col("longer_documents")) / total_documents,
            "truncated_tokens": total_tokens
            - F.expr("longer_tokens - length * longer_documents"),
            "total_documents": total_documents,
            "total_tokens": total_tokens,
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``length`` that covers at least each given ``share`` of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("shares must lie between 0 and 1")
    decimal_probabilities = F.array(*(F.lit(Decimal(str(p))) for p in probabilities))
    return (
        histogram.withColumn("share", F.explode(decimal_probabilities))
        .where("total_documents - longer_documents >= share * total_documents")
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("length").alias("length"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``cut_documents``, ``lost_tokens`` and ``kept_tokens`` per ``context_limit``."""
    if not all(limit >= 0 for limit in limits):
        raise ValueError("context limits cannot be negative")

    def total_over_limit(suffix_sum_sql: str) -> Column:
        return F.expr(f"max(if(length > context_limit, {suffix_sum_sql}, 0))")

    truncated_documents = total_over_limit("documents + longer_documents")
    lost_tokens = total_over_limit(
        "tokens + longer_tokens"
    ) - truncated_documents * F.col("context_limit")
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy("context_limit")
        .agg(
            truncated_documents.alias("cut_documents"),
            lost_tokens.alias("lost_tokens"),
            (F.max("total_tokens") - lost_tokens).alias("kept_tokens"),
        )
    )
