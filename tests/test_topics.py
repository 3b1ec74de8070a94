"""Test that the topic model, which infers mixtures in batches, matches Spark ML's LDA."""

import numpy as np
import pytest
from pyspark.ml.clustering import LDA

from tests.support import collect_column, make_matrix
from wardlens.functions import dirichlet
from wardlens.functions.sparse import SparseRows
from wardlens.learn import topics
from wardlens.learn.saving import SavedModel
from wardlens.learn.spark_ml import TopicRisk, TopicRiskModel, add_feature_vectors

RNG = np.random.default_rng(0)
PRESENT = RNG.random((200, 40)) < np.linspace(0, 0.8, 200)[:, None]
COUNTS = PRESENT * RNG.integers(1, 4, PRESENT.shape)
ROWS = SparseRows(np.append(0, PRESENT.sum(axis=1).cumsum()), PRESENT.nonzero()[1])
AFFINITIES = RNG.dirichlet(np.ones(40), 4).T
START = np.ones(4)


@pytest.mark.parametrize(
    "dense", [PRESENT, COUNTS, PRESENT[-1:]], ids=["0/1", "counts", "one row"]
)
def test_topics_and_mixtures_match_spark_ml(spark, dense, monkeypatch, tmp_path):
    monkeypatch.setattr(topics, "HELD_ENTRIES", 1000)
    matrix = make_matrix(spark, dense)
    matrix = matrix.with_rows(matrix.rows.repartition(2, "person_id")).materialized()
    lda_params = {
        "subsamplingRate": 1.0,
        "learningOffset": 1.0,
        "optimizeDocConcentration": False,
    }
    documents_df = add_feature_vectors(matrix.where("size(feature_ids) > 0"))
    reference_model = LDA(k=4, maxIter=4, seed=7, **lda_params).fit(documents_df)
    model = TopicRisk(4, 4, seed=7).fit(matrix)
    assert model.topics.counts == pytest.approx(
        reference_model.topicsMatrix().toArray(), rel=1e-8
    )

    saved_model = SavedModel(
        "dense", "topics", TopicRiskModel(reference_model, model.weights), matrix.width
    )
    saved_model.save(spark, str(tmp_path))
    expected = collect_column(
        SavedModel.load(spark, str(tmp_path)).model.score(matrix), "mixture"
    )
    assert collect_column(model.score(matrix), "mixture") == pytest.approx(
        expected, abs=1e-8
    )


def test_batched_inference_matches_per_row_inference_with_fewer_calls(monkeypatch):
    calls = []
    original_exp_digamma = dirichlet.exp_digamma
    monkeypatch.setattr(
        dirichlet,
        "exp_digamma",
        lambda x: calls.append(len(x)) or original_exp_digamma(x),
    )
    monkeypatch.setattr(dirichlet, "POOL_NUMBERS", 2000)
    single_rows = (ROWS.take(np.array([row])) for row in range(len(ROWS)))
    expected = np.vstack(
        [dirichlet.infer_mixtures(row, AFFINITIES, START) for row in single_rows]
    )
    n_unbatched_calls = len(calls)
    assert dirichlet.infer_mixtures(ROWS, AFFINITIES, START) == pytest.approx(
        expected, rel=1e-10
    )
    assert len(calls) - n_unbatched_calls < n_unbatched_calls / 5


def test_sample_weights_are_equivalent_to_duplicated_rows():
    sample_weights = 1 + np.arange(len(ROWS)) % 3
    duplicated_rows = ROWS.take(np.repeat(np.arange(len(ROWS)), sample_weights))
    weighted_stats, duplicated_stats = np.zeros((2, *AFFINITIES.shape))
    dirichlet.infer_mixtures(ROWS, AFFINITIES, START, sample_weights, weighted_stats)
    dirichlet.infer_mixtures(
        duplicated_rows,
        AFFINITIES,
        START,
        np.ones(len(duplicated_rows)),
        duplicated_stats,
    )
    assert weighted_stats == pytest.approx(duplicated_stats, rel=1e-10)
    assert weighted_stats.sum(axis=1) == pytest.approx(sample_weights @ PRESENT)


def test_exp_digamma_matches_spark_ml(spark):
    points = np.geomspace(0.01, 1e7, 60)
    digamma = spark._jvm.org.apache.commons.math3.special.Gamma.digamma
    expected = np.exp([digamma(point) for point in points.tolist()])
    assert dirichlet.exp_digamma(points) == pytest.approx(expected, rel=1e-12, abs=0)
