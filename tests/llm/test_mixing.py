import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows
from wardlens.llm.mixing import MixtureConfig, mix_documents, plan_mixture

TOKENS = np.array([100.0, 1000.0, 10_000.0])
ONES = np.ones(3)
SOURCES = ["web"] * 1500 + ["books"] * 300 + [None] * 100
ROWS = [(i, "w " * (1 + i % 19), source) for i, source in enumerate(SOURCES)]
MIXTURE = MixtureConfig(max_epochs=2.5, block_documents=8)


def weights(config: MixtureConfig) -> np.ndarray:
    raw_weights = TOKENS ** config.exponent(TOKENS, ONES)
    return raw_weights / raw_weights.sum()


def test_exponent_reaches_target_entropy_unless_capped_by_max_epochs():
    uncapped_weights = weights(MixtureConfig(target_entropy=0.8, max_epochs=100))
    assert -uncapped_weights @ np.log(uncapped_weights) == pytest.approx(
        0.8 * math.log(3)
    )
    capped_weights = weights(MixtureConfig(target_entropy=0.8, max_epochs=2))
    assert (capped_weights * TOKENS.sum() / TOKENS).max() == pytest.approx(2)
    assert MixtureConfig(target_entropy=0).exponent(TOKENS, ONES) == 1
    assert MixtureConfig().exponent(TOKENS[:1], np.array([5.0])) == 1


def test_plan_fills_each_source_token_budget_epoch_by_epoch(spark):
    docs = documents(spark, ROWS, "source STRING")
    plan = plan_mixture(docs, MIXTURE).collect()
    tokens_by_source = Counter()
    for _, text, source in ROWS:
        tokens_by_source[source] += len(text.split())
    raw_weights = {
        source: n ** plan[0].exponent for source, n in tokens_by_source.items()
    }
    for source in tokens_by_source:
        samples = sorted(
            (row for row in plan if row.source == source), key=lambda r: r.tokens_before
        )
        cumulative_tokens = np.cumsum([0, *(row.tokens for row in samples)])
        assert [row.tokens_before for row in samples] == cumulative_tokens[:-1].tolist()
        target_tokens = (
            tokens_by_source.total() * raw_weights[source] / sum(raw_weights.values())
        )
        assert cumulative_tokens[-1] == pytest.approx(target_tokens, abs=11)
        assert all(
            row.epoch == row.tokens_before // tokens_by_source[source]
            for row in samples
        )
        assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)
    null_source_samples = sorted(
        (row.tokens_before, row.doc_id) for row in plan if row.source is None
    )
    assert 240 <= len(null_source_samples) <= 260
    assert [doc_id for _, doc_id in null_source_samples[:100]] != [
        doc_id for _, doc_id in null_source_samples[100:200]
    ]
    assert set(plan) == set(plan_mixture(docs.repartition(3), MIXTURE).collect())

    mixed_df = mix_documents(docs, MIXTURE)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in plan
    )


def test_single_full_epoch_preserves_edge_case_rows(spark):
    rows = [
        (i, text, "a")
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)])
    ]
    rows += [(None, "no id", "a"), (20, "twice", None), (20, "twice", None)]
    docs = documents(spark, [*rows, (30, "", "wordless")], "source STRING")
    mixed_df = mix_documents(docs, MixtureConfig(target_entropy=0)).select(
        "doc_id", "text", "source"
    )
    assert Counter(collect_sorted_rows(mixed_df)) == Counter(rows)


def test_custom_token_counts_empty_input_and_infeasible_budget(spark):
    docs = documents(spark, ROWS, "source STRING")
    plan_df = plan_mixture(docs, MixtureConfig(budget=0.15, max_epochs=1), F.lit(1))
    assert dict(plan_df.groupBy("source").count().collect()) == {
        "web": 95,
        "books": 95,
        None: 95,
    }
    assert mix_documents(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        MixtureConfig(budget=2, max_epochs=1)
