"""Tests for composite models, Spark ML models, model persistence and explanations."""

import json

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.classification import NaiveBayes as SparkNaiveBayes

from tests.support import (
    collect_column,
    cosine_similarities,
    make_matrix,
    make_noisy_binary_data,
    pairwise_auc,
)
from wardlens.learn.base import MAX_WIDTH, fit_all, score_all
from wardlens.learn.bayes import NaiveBayes
from wardlens.learn.boosting import AdaBoost, GradientBoosting
from wardlens.learn.composite import EmbeddingNeighbours, OnEmbedding, Stack
from wardlens.learn.forest import RandomForest
from wardlens.learn.net import NeuralNet
from wardlens.learn.saving import SavedModel
from wardlens.learn.spark_ml import (
    SparkBoosting,
    SparkClassifier,
    TopicRisk,
    add_feature_vectors,
)
from wardlens.operators.matrix import Matrix

PRESENT, LABELS = make_noisy_binary_data(1400)
NET = NeuralNet((20, 10), max_passes=12)
TREES = GradientBoosting(8, learning_rate=0.3)
KNN_LEARNER = EmbeddingNeighbours(NET, k=5)


@pytest.fixture(scope="module")
def train(spark):
    return make_matrix(spark, PRESENT[:1000], LABELS[:1000])


@pytest.fixture(scope="module")
def unseen(spark):
    return make_matrix(spark, PRESENT[1000:], LABELS[1000:])


@pytest.fixture(scope="module")
def models(train):
    learners = [
        Stack((NaiveBayes(), RandomForest(8, depth=8), AdaBoost(8, 3, 0.5)), TREES),
        Stack(
            (NET, TREES),
            SparkClassifier(LogisticRegression(maxIter=5)),
            keep_features=True,
        ),
        OnEmbedding(NET, TREES),
        KNN_LEARNER,
        EmbeddingNeighbours(NET, k=25, vote_labels=True),
        EmbeddingNeighbours(NET, voter=TREES, metric="manhattan"),
        OnEmbedding(NET, SparkBoosting(5)),
    ]
    return fit_all(learners, train)


def test_all_models_generalise_and_round_trip_through_save_and_load(
    spark, models, unseen, tmp_path
):
    all_scores = collect_column(score_all(list(models.values()), unseen), "scores").T
    for model, scores in zip(models.values(), all_scores):
        assert pairwise_auc(LABELS[1000:], scores) > 0.8
        SavedModel("dense", "any", model, unseen.width).save(spark, str(tmp_path))
        loaded = SavedModel.load(spark, str(tmp_path)).model
        assert collect_column(loaded.score(unseen)) == pytest.approx(scores)


def test_composite_models_share_fitted_net(models):
    assert models[KNN_LEARNER].net is models[OnEmbedding(NET, TREES)].net is models[NET]


def test_knn_score_is_mean_net_score_of_nearest_embeddings(models, train, unseen):
    embedded_train = models[NET].embed(train)
    embedded_test = models[NET].embed(unseen)
    base = collect_column(embedded_train, "embedding")
    queries = collect_column(embedded_test, "embedding")
    neighbour_indices = np.argsort(
        -cosine_similarities(queries, base).round(12), kind="stable"
    )[:, : KNN_LEARNER.k]
    expected = collect_column(embedded_train, "net_score")[neighbour_indices].mean(
        axis=1
    )
    assert collect_column(models[KNN_LEARNER].score(unseen)) == pytest.approx(expected)


def test_feature_vectors_contain_binary_and_appended_numeric_features(spark):
    binary_matrix = make_matrix(spark, PRESENT[:9])
    extended_features = np.column_stack([PRESENT[:9], np.arange(9) - 1])
    for matrix, expected in (
        (binary_matrix, PRESENT[:9]),
        (binary_matrix.append(["person_id - 1"]), extended_features),
    ):
        vectors = (
            add_feature_vectors(matrix)
            .orderBy("person_id")
            .select("features")
            .collect()
        )
        assert np.array_equal([vector.toArray() for (vector,) in vectors], expected)


def test_naive_bayes_matches_spark_ml(models, train, unseen):
    spark_ml_model = SparkClassifier(SparkNaiveBayes(modelType="bernoulli")).fit(train)
    # Spark ML also smooths the class priors, which shifts the scores slightly.
    expected = pytest.approx(collect_column(spark_ml_model.score(unseen)), abs=1e-3)
    assert collect_column(models[NaiveBayes()].score(unseen)) == expected


def test_topic_risk_separates_classes_with_disjoint_vocabularies(spark, tmp_path):
    labels = (np.arange(300) % 4 == 0).astype(int)
    vocabulary_mask = np.arange(20) // 10 == labels[:, None]
    features = vocabulary_mask & (np.random.default_rng(0).random((300, 20)) < 0.6)
    features[1] = False
    matrix = make_matrix(spark, features, labels)
    SavedModel("dense", "topics", TopicRisk(2, 8).fit(matrix), 20).save(
        spark, str(tmp_path)
    )
    scored = SavedModel.load(spark, str(tmp_path)).model.score(matrix)
    mixtures = collect_column(scored, "mixture")
    risks = collect_column(scored)
    topic_sums = (2 * labels - 1) @ mixtures
    weights = 1 - (topic_sums - topic_sums.max()) / (
        abs(topic_sums.max()) - abs(topic_sums.min())
    )
    assert mixtures.sum(axis=1) == pytest.approx(features.any(axis=1).astype(float))
    assert risks == pytest.approx(mixtures @ weights)
    assert pairwise_auc(labels, risks) > 0.99


def test_load_falls_back_to_previous_version_after_incomplete_save(
    spark, models, tmp_path
):
    model_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        SavedModel.load(spark, model_dir)
    for name in ("earlier", "unfinished"):
        SavedModel("dense", name, models[TREES], 12).save(spark, model_dir)
    max(tmp_path.glob("version=*/_SUCCESS")).unlink()
    assert SavedModel.load(spark, model_dir).candidate == "earlier"


def test_load_rejects_arbitrary_classes_in_model_file(spark, tmp_path):
    version_dir = tmp_path / "version=0"
    version_dir.mkdir()
    # Simulate a tampered model file.
    tampered_model = {"class": ["wardlens.learn.saving", "SparkSession"], "fields": {}}
    (version_dir / "model.json").write_text(json.dumps(tampered_model))
    (version_dir / "_SUCCESS").touch()
    with pytest.raises(ValueError, match="no part of a model"):
        SavedModel.load(spark, str(tmp_path))


def test_fit_rejects_matrix_too_wide_for_model_broadcast(train):
    with pytest.raises(ValueError, match="too many"):
        TREES.fit(Matrix(train.rows, MAX_WIDTH + 1))


def expected_value(tree, columns, row, known_columns):
    """Return the tree's expected prediction given only the row's ``known_columns``.

    Splits on other columns average both branches in proportion to their node weights.
    """
    weights, splits = list(tree.weights), []
    for split in reversed(range(len(tree.tests))):
        parent = tree.sources[split]
        column = columns[tree.tests[split]]
        weights[parent] += weights[split + 1]
        weight_fraction = weights[split + 1] / weights[parent]
        splits.append(
            (parent, row[column] if column in known_columns else weight_fraction)
        )
    leaf_probs = [1.0]
    for parent, branch_prob in reversed(splits):
        leaf_probs.append(leaf_probs[parent] * branch_prob)
        leaf_probs[parent] -= leaf_probs[-1]
    return np.dot(leaf_probs, tree.values)
