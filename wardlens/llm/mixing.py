"""Temperature-based source mixing: sample a token budget using smoothed source proportions.

A source with token share ``p`` gets a weight proportional to ``p ** exponent``. Exponent 1 preserves
the corpus distribution, and 0 weights all sources equally at the cost of oversampling small ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.frames import with_prefix_sums
from wardlens.operators.joins import lookup_join
from wardlens.storage import materialize

BISECTION_STEPS = 50
PERMUTATION_RANGE_BITS = 52
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling configuration for a source mixture.

    ``budget`` is the number of tokens to sample, as a multiple of the corpus size.
    ``target_entropy`` is the target entropy of the weights, as a fraction of the entropy of uniform
    weights. ``max_epochs`` caps how often a source is repeated and takes precedence over the
    entropy target. Sources are shuffled and interleaved in blocks of about ``block_documents``.

    With ``fill``, ``budget`` is a lower bound. The sample is as large as the weights allow within
    ``max_epochs``, so tokens are dropped only where the weights require it.
    """

    budget: float = 1.0
    target_entropy: float = 1.0
    max_epochs: float = 4.0
    block_documents: int = 64
    seed: int = 0
    fill: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs < math.inf:
            raise ValueError(
                "the budget must be positive and at most max_epochs, which is finite"
            )
        if not 0 <= self.target_entropy <= 1 or self.block_documents < 1:
            raise ValueError(
                "target_entropy must lie between 0 and 1, and blocks hold a document"
            )

    def exponent(self, tokens: np.ndarray, source_counts: np.ndarray) -> float:
        """Solve for the exponent, given ``source_counts[i]`` sources of ``tokens[i]`` tokens each.

        Entropy and repetition both decrease as the exponent increases. Returns the largest exponent
        that meets the entropy target, increased if necessary to satisfy ``max_epochs``.
        """

        def compute_weights(exponent: float) -> np.ndarray:
            return tokens**exponent / (source_counts @ tokens**exponent)

        def meets_entropy_target(exponent: float) -> bool:
            entropy = -source_counts @ (
                compute_weights(exponent) * np.log(compute_weights(exponent))
            )
            return (
                entropy
                >= self.target_entropy * math.log(source_counts.sum()) - _TOLERANCE
            )

        def within_epoch_limit(exponent: float) -> bool:
            epochs = (
                self.budget
                * (source_counts @ tokens)
                * compute_weights(exponent)
                / tokens
            )
            return epochs.max() <= self.max_epochs + _TOLERANCE

        return max(
            _bisect(meets_entropy_target, 0.0, 1.0),
            _bisect(within_epoch_limit, 1.0, 0.0),
        )

    def drawn(
        self, tokens: np.ndarray, source_counts: np.ndarray, exponent: float
    ) -> float:
        """Return the number of tokens to sample at ``exponent``, as a multiple of the corpus size."""
        if not self.fill:
            return self.budget
        weights = tokens**exponent / (source_counts @ tokens**exponent)
        return float(
            self.max_epochs * (tokens / weights).min() / (source_counts @ tokens)
        )


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"\S+"))


def plan_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Build a sampling plan with one row for each time a document is sampled.

    ``tokens`` gives the document size and defaults to the word count of ``text``. Each source's
    documents are hashed into blocks, which are reshuffled every epoch and read until the source's
    budget is reached, to within half a document. Sampling is without replacement within an epoch.

    The result has ``doc_id``, ``source``, ``tokens``, ``epoch`` (zero-based), ``block``,
    ``tokens_before`` (the source's running total before this row), the source's ``weight`` and
    ``budget``, the ``exponent``, and ``progress`` (the fraction of the budget used before this
    block). Ordering by ``progress``, ``source`` and ``tokens_before`` gives a stream in which any
    sufficiently long range matches the target weights.

    A null source is treated as a separate source. Null or negative sizes count as 0, and sources
    with no tokens are skipped. Rows with the same source and id, including nulls, are treated as
    one document and their sizes are summed. Empty input returns an empty plan. Sampling is
    deterministic, based on hashes of source, id and seed.
    """
    samples_df = _sample_documents(docs, config, tokens)
    derived_columns = {
        "source": F.col("origin.source"),
        "progress": F.expr("block_start / budget"),
    }
    return samples_df.withColumns(derived_columns).select(
        *("doc_id", "source", "tokens", "epoch", "block", "tokens_before"),
        *("weight", "budget", "exponent", "progress"),
    )


def mix_documents(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Repeat each row of ``docs`` as many times as ``plan_mixture`` samples its document.

    The repeat count is derived from each source's last sample, which avoids joining the text to
    the full plan.
    """
    seed = config.seed
    sort_key = F.struct(
        "epoch",
        _block_shuffle_key(seed).alias("block"),
        _document_shuffle_key(seed).alias("own"),
    )
    samples_df = _sample_documents(docs, config, tokens)
    last_samples_df = samples_df.groupBy("origin", "blocks").agg(
        F.max(sort_key).alias("last")
    )
    keyed_df = docs.select(
        "doc_id", F.struct("source").alias("origin"), F.struct("*").alias("row")
    )
    n_repeats = F.col("epoch") + (sort_key <= F.col("last")).cast("int")
    return (
        lookup_join(keyed_df, last_samples_df, ["origin"])
        .withColumns({"epoch": F.col("last.epoch"), "block": _get_block_id(seed)})
        .withColumn("draw", F.explode(F.array_repeat(F.lit(0), n_repeats)))
        .select("row.*")
    )


def _sample_documents(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    token_count = F.greatest(
        (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes_df = materialize(
        docs.select(
            "doc_id", F.struct("source").alias("origin"), token_count.alias("tokens")
        )
        .groupBy("origin", "doc_id")
        .agg(F.sum("tokens").alias("tokens"))
    )
    budgets_df = _compute_source_budgets(doc_sizes_df, config)
    doc_sizes_df = lookup_join(doc_sizes_df, budgets_df, ["origin"]).withColumn(
        "block", _get_block_id(config.seed)
    )
    block_window = Window.partitionBy("origin", "block", "epoch").orderBy(
        _document_shuffle_key(config.seed)
    )
    tokens_before = (
        F.col("block_start") + F.sum("tokens").over(block_window) - F.col("tokens")
    )
    return (
        doc_sizes_df.join(
            _schedule_blocks(doc_sizes_df, config.seed), ["origin", "block"]
        )
        .withColumn("tokens_before", tokens_before)
        .where("tokens_before + tokens / 2 <= budget")
    )


def _get_block_id(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("blocks"))


def _block_shuffle_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "origin", "epoch", "block")


def _document_shuffle_key(seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), "epoch", "doc_id"), "doc_id")


def _compute_source_budgets(
    doc_sizes_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    sources_df = materialize(
        doc_sizes_df.groupBy("origin")
        .agg(
            F.sum("tokens").alias("available"),
            F.ceil(F.count("*") / config.block_documents).alias("blocks"),
        )
        .where("available > 0")
    )
    # Safe to collect for any number of sources: n tokens give at most sqrt(2n) distinct totals.
    size_histogram = sorted(sources_df.groupBy("available").count().collect()) or [
        (1, 1)
    ]
    tokens, source_counts = np.array(size_histogram, float).T
    exponent = config.exponent(tokens, source_counts)
    weight = F.pow("available", exponent) / float(source_counts @ tokens**exponent)
    sampling_ratio = config.drawn(tokens, source_counts, exponent)
    budget = F.least(
        F.round(weight * sampling_ratio * float(source_counts @ tokens)).cast("long"),
        F.floor(F.col("available") * config.max_epochs),
    )
    columns = {"weight": weight, "budget": budget, "exponent": F.lit(exponent)}
    return sources_df.withColumns(columns).where("budget > 0")


def _schedule_blocks(doc_sizes_df: DataFrame, seed: int) -> DataFrame:
    """Return each (block, epoch) pair whose ``block_start`` offset is within its source's budget."""
    block_epochs_df = (
        doc_sizes_df.groupBy("origin", "block")
        .agg(
            F.sum("tokens").alias("size"),
            *(F.max(c).alias(c) for c in ("available", "budget")),
        )
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int((budget - 1) div available)))")
        )
    )
    partition_keys = ["origin", "epoch"]
    sum_columns = {"before": "size"}
    return (
        with_prefix_sums(
            block_epochs_df,
            partition_keys,
            _block_shuffle_key(seed),
            PERMUTATION_RANGE_BITS,
            sum_columns,
        )
        .withColumn("block_start", F.expr("epoch * available + before"))
        .where("block_start <= budget")
        .select("origin", "block", "epoch", "block_start")
    )


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the value closest to ``target`` satisfying ``predicate``, which must hold at ``feasible``."""
    if predicate(target):
        return target
    for _ in range(BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible
