"""Jobs that each evaluate one model type on infection status.

Most train on a random half of the tested persons and score both halves, flagging the test half as
``held_out``, so that training fit and generalisation can be assessed from one table.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.sampling import in_train
from wardlens.learn.base import Learner, Model
from wardlens.learn.bayes import NaiveBayes
from wardlens.learn.boosting import AdaBoost, GradientBoosting
from wardlens.learn.composite import EmbeddingNeighbours, OnEmbedding, Stack
from wardlens.learn.forest import RandomForest
from wardlens.learn.net import NeuralNet
from wardlens.learn.spark_ml import SparkBoosting, TopicRisk
from wardlens.operators.matrix import Dictionary, Matrix
from wardlens.plans.training_sets import build_population_dataset, build_status_dataset
from wardlens.session import create_local_dataframe
from wardlens.sources.extract import Extract

STACKING_BASE_LEARNERS = MappingProxyType(
    {"bayes": NaiveBayes(), "forest": RandomForest()}
)
_PERSON_COLUMNS = ("person_id", "label", "held_out")


def adaboost_rounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the root feature, error and tree weight for each AdaBoost round."""
    matrix, dictionary = build_status_dataset(Extract(spark, input_dir))
    model = AdaBoost().fit(matrix)
    feature_ids = model.tests.columns
    round_rows = (
        (
            round_no,
            int(feature_ids[tree.tests[0]]) if tree.tests else None,
            error,
            abs(tree.values[0]),
        )
        for round_no, (tree, error) in enumerate(
            zip(model.trees, model.errors), start=1
        )
    )
    schema = "round_no INT, feature_id INT, error DOUBLE, tree_weight DOUBLE"
    rounds_df = create_local_dataframe(spark, round_rows, schema).join(
        dictionary.entries, "feature_id", "left"
    )
    return rounds_df.selectExpr(
        "round_no",
        "feature_col AS root_col",
        "feature_val AS root_val",
        "error",
        "tree_weight",
    )


def gradient_boosted_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score with class-balanced boosted trees of depth 5, sampling half the features per split."""
    learner = GradientBoosting(depth=5, feature_share=0.5, balanced=True)
    return _fit_and_score(spark, input_dir, learner).select(*_PERSON_COLUMNS, "score")


def deep_boosted_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score with the deep boosting baseline: boosted trees of depth 10."""
    learner = GradientBoosting(depth=10)
    return _fit_and_score(spark, input_dir, learner).select(*_PERSON_COLUMNS, "score")


def random_forest_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score with the random forest baseline: 200 trees with a maximum depth of 100."""
    return _fit_and_score(spark, input_dir, RandomForest()).select(
        *_PERSON_COLUMNS, "score"
    )


def neural_net_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score with a neural network that has four hidden layers, dropout and early stopping."""
    learner = NeuralNet((100, 50, 25, 10), dropout=0.2)
    return _fit_and_score(spark, input_dir, learner).select(*_PERSON_COLUMNS, "score")


def neural_net_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Embed every person using the last hidden layer of a network trained on all tested persons."""
    matrix, _ = build_population_dataset(Extract(spark, input_dir))
    model = NeuralNet().fit(matrix.where("label IS NOT NULL"))
    return model.embed(matrix, "score").rows.select(
        "person_id", "label", "embedding", "score"
    )


def embedding_neighbour_scores(
    spark: SparkSession, input_dir: str, k: int = 7
) -> DataFrame:
    """Score held-out persons by the mean network score of their k nearest training neighbours."""
    matrix, model = _fit_on_train_split(spark, input_dir, EmbeddingNeighbours(k=k))
    knn_scores_df = model.score(matrix.where("held_out")).rows.select(
        "person_id", "score"
    )
    scored_df = model.net.embed(matrix).rows.join(knn_scores_df, "person_id", "left")
    return scored_df.select(*_PERSON_COLUMNS, "embedding", "net_score", "score")


def embedding_label_vote(spark: SparkSession, input_dir: str, k: int = 20) -> DataFrame:
    """Score held-out persons by the positive rate among their k nearest training neighbours.

    The network is only used to measure similarity; the score comes from observed labels.
    """
    matrix, model = _fit_on_train_split(
        spark, input_dir, EmbeddingNeighbours(k=k, vote_labels=True)
    )
    return model.score(matrix.where("held_out")).rows.select(
        "person_id", "label", "score"
    )


def embedding_classifier_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score with boosted trees trained only on each person's neural network embedding."""
    scored_df = _fit_and_score(spark, input_dir, OnEmbedding())
    return scored_df.select(*_PERSON_COLUMNS, "embedding", "score")


def stacked_ensemble_scores(
    spark: SparkSession,
    input_dir: str,
    bases: Mapping[str, Learner] = STACKING_BASE_LEARNERS,
    final: Learner = SparkBoosting(),
) -> DataFrame:
    """Score with a meta-model trained on base model probabilities, returned as ``<name>_score``."""
    scored_df = _fit_and_score(spark, input_dir, Stack(tuple(bases.values()), final))
    base_score_exprs = (
        f"score_bases[{index}] AS {name}_score" for index, name in enumerate(bases)
    )
    return scored_df.selectExpr(*_PERSON_COLUMNS, *base_score_exprs, "score")


def net_augmented_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score with boosted trees trained on all features plus a neural network's probability."""
    learner = Stack((NeuralNet(),), GradientBoosting(), keep_features=True)
    scored_df = _fit_and_score(spark, input_dir, learner)
    return scored_df.selectExpr(
        *_PERSON_COLUMNS, "score_bases[0] AS net_score", "score"
    )


def topic_risk_scores(
    spark: SparkSession, input_dir: str, n_topics: int = 10
) -> DataFrame:
    """Fit a topic model on tested persons and return every person's topic mixture and risk."""
    matrix, dictionary = build_population_dataset(Extract(spark, input_dir))
    train_dictionary = Dictionary.of(
        dictionary.counts_in(matrix.where("label IS NOT NULL"))
    )
    matrix = train_dictionary.recode(matrix, dictionary).materialized().spread()
    model = TopicRisk(n_topics).fit(matrix.where("label IS NOT NULL"))
    return model.score(matrix, "risk").rows.select(
        "person_id", "label", "mixture", "risk"
    )


def _fit_on_train_split(
    spark: SparkSession, input_dir: str, learner: Learner
) -> tuple[Matrix, Model]:
    matrix, _ = build_status_dataset(Extract(spark, input_dir))
    matrix = matrix.with_column("held_out", ~in_train(matrix.keys))
    return matrix, learner.fit(matrix.where("NOT held_out"))


def _fit_and_score(spark: SparkSession, input_dir: str, learner: Learner) -> DataFrame:
    matrix, model = _fit_on_train_split(spark, input_dir, learner)
    return model.score(matrix).rows
