"""Learners backed by ``pyspark.ml``: classifier wrappers and topic-model risk scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.learn.base import Learner, Model
from wardlens.learn.bayes import NaiveBayes
from wardlens.learn.splits import DEFAULT_BINS
from wardlens.learn.topics import Topics, fit_topics
from wardlens.operators.matrix import Matrix
from wardlens.operators.risk import compute_factor_risk, compute_factor_weights
from wardlens.storage import materialize, new_temp_path

# Feature value of the synthetic preconditioning row (see ``RidgeLogistic``). The row contributes
# roughly the inverse of this value to the gradient of the mean loss.
BALLAST_VALUE = 2.0**48


def add_feature_vectors(matrix: Matrix) -> DataFrame:
    """Return the matrix rows with a Spark ML ``features`` vector, sparse in the binary columns."""
    df, n_binary = matrix.rows, matrix.n_binary
    if n_binary:
        vectorizer = _build_binary_vectorizer(
            matrix.spark.sparkContext.applicationId, n_binary
        )
        terms = F.col("feature_ids").cast("array<string>")
        df = vectorizer.transform(df.withColumn("terms", terms))
        # Replace the vectorizer's per-feature metadata, which would bloat every query plan.
        df = df.withMetadata("features", {"ml_attr": {"num_attrs": n_binary}}).drop(
            "terms"
        )
    if matrix.is_binary and n_binary:
        return df
    values_by_id = F.map_from_arrays("feature_ids", matrix.values)
    numeric_ids = F.sequence(F.lit(n_binary), F.lit(max(matrix.width - 1, n_binary)))
    numeric_vector = array_to_vector(
        F.transform(numeric_ids, lambda i: F.coalesce(values_by_id[i], F.lit(0.0)))
    )
    if not n_binary:
        return df.withColumn("features", numeric_vector)
    df = df.withColumnRenamed("features", "present").withColumn(
        "numbers", numeric_vector
    )
    df = VectorSizeHint(inputCol="numbers", size=matrix.width - n_binary).transform(df)
    assembler = VectorAssembler(inputCols=["present", "numbers"], outputCol="features")
    assembled_df = assembler.transform(df).drop("present", "numbers")
    return assembled_df.withMetadata(
        "features", {"ml_attr": {"num_attrs": matrix.width}}
    )


@lru_cache(maxsize=8)
def _build_binary_vectorizer(application: str, width: int) -> CountVectorizerModel:
    vocabulary = list(map(str, range(width)))
    return CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "features", binary=True
    )


@dataclass(frozen=True)
class SparkClassifier(Learner):
    """Wraps an estimator or pipeline that reads ``features`` and ``label`` and outputs ``probability``."""

    estimator: Estimator

    def fit_on(
        self, matrix: Matrix, submodels: Sequence[Model]
    ) -> SparkClassifierModel:
        train_df = materialize(add_feature_vectors(matrix).select("features", "label"))
        model = self.estimator.fit(train_df)
        stages = getattr(model, "stages", [model])
        if any(getattr(stage, "hasSummary", False) for stage in stages):
            # A training summary references the session, which can't be serialized for tasks.
            # Saving and reloading the model drops the summary.
            model_path = new_temp_path(matrix.spark, "classifier")
            model.save(model_path)
            model = model.load(model_path)
        return SparkClassifierModel(model)


class RidgeLogistic(Estimator):
    """Fits an L2-regularized ``regression`` on unscaled, unweighted rows in few iterations.

    Spark ML's solver divides each feature by its standard deviation even with standardization off.
    That inflates the penalty's curvature on rare features, so the iteration count grows with the row
    count. One synthetic preconditioning row with huge values and negligible weight adds four times
    the regularization parameter to every variance. This evens out the curvatures and shifts the
    optimum by no more than rounding error.
    """

    def __init__(self, regression: LogisticRegression):
        super().__init__()
        if regression.getStandardization() or regression.isSet("weightCol"):
            raise ValueError(
                "the regression must use neither standardization nor row weights"
            )
        self.regression = regression

    def _fit(self, dataset: DataFrame) -> Transformer:
        train_df = dataset.select("features", "label")
        regression = self.regression
        if (first_row := train_df.first()) is None:
            return regression.fit(train_df)
        preconditioning_df = train_df.sparkSession.range(1, numPartitions=1).select(
            array_to_vector(
                F.array_repeat(F.lit(BALLAST_VALUE), len(first_row.features))
            ),
            F.lit(first_row.label),
            F.lit(4 * regression.getRegParam() * train_df.count() / BALLAST_VALUE**2),
        )
        weighted_df = train_df.withColumn("weight", F.lit(1.0)).union(
            preconditioning_df
        )
        return regression.fit(weighted_df, {regression.weightCol: "weight"})


@dataclass(frozen=True)
class SparkBoosting(Learner):
    """Spark ML gradient-boosted trees. Rows are treated as dense, so this suits narrow matrices."""

    n_trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    max_bins: int = DEFAULT_BINS

    def fit_on(self, matrix: Matrix, submodels: Sequence[Model]) -> Model:
        if matrix.rows.isEmpty():
            return NaiveBayes().fit_on(matrix, submodels)
        params = {
            "maxIter": self.n_trees,
            "maxDepth": self.depth,
            "maxBins": self.max_bins,
        }
        classifier = GBTClassifier(stepSize=self.learning_rate, seed=0, **params)
        return SparkClassifier(classifier).fit_on(matrix, submodels)


@dataclass(frozen=True, eq=False)
class SparkClassifierModel(Model):
    transformer: Transformer

    def score(self, matrix: Matrix, column: str = "score") -> Matrix:
        scored_df = self.transformer.transform(add_feature_vectors(matrix))
        score = vector_to_array(F.col("probability"))[1].alias(column)
        return matrix.with_rows(
            scored_df.select(*matrix.rows.drop(column).columns, score)
        )


@dataclass(frozen=True)
class TopicRisk(Learner):
    """Fits unsupervised LDA topics, then weights each by its association with the label.

    The score ranks rows but is not a probability.
    """

    n_topics: int = 10
    n_steps: int = 20
    seed: int = 0

    def fit_on(self, matrix: Matrix, submodels: Sequence[Model]) -> TopicRiskModel:
        """Fit with variational Bayes, using batches the size of the training set."""
        topics = fit_topics(matrix, self.n_topics, self.n_steps, self.seed)
        if topics is None:
            return TopicRiskModel(None, [None] * self.n_topics)
        mixtures_df = (
            TopicRiskModel(topics, [None] * self.n_topics).mixtures(matrix).rows
        )
        weights_df = compute_factor_weights(mixtures_df, self.n_topics).orderBy(
            "factor_id"
        )
        return TopicRiskModel(topics, [row.weight for row in weights_df.collect()])


@dataclass(frozen=True, eq=False)
class TopicRiskModel(Model):
    """Topics with their weights. Models saved by earlier versions hold a Spark ML topic model."""

    topics: Topics | Transformer | None
    weights: list[float | None]

    def mixtures(self, matrix: Matrix) -> Matrix:
        """Add each row's topic distribution as ``mixture``. Rows with no entries get all zeros."""
        if self.topics is None:
            return matrix.with_column(
                "mixture", F.array_repeat(F.lit(0.0), len(self.weights))
            )
        if isinstance(self.topics, Topics):
            return matrix.with_column("mixture", self.topics.shares(matrix))
        mixture = vector_to_array(F.col("topicDistribution")).alias("mixture")
        transformed_df = self.topics.transform(add_feature_vectors(matrix))
        return matrix.with_rows(
            transformed_df.select(*matrix.rows.drop("mixture").columns, mixture)
        )

    def score(self, matrix: Matrix, column: str = "score") -> Matrix:
        """Add the risk score as ``column``, along with the ``mixture`` column."""
        return self.mixtures(matrix).with_column(
            column, compute_factor_risk("mixture", self.weights)
        )
