"""Bernoulli naive Bayes, implemented as one aggregation for fitting and one for scoring."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import storage
from wardlens.operators.features import FEATURE_KEYS, PERSON_KEYS
from wardlens.operators.joins import lookup_join
from wardlens.operators.labels import count_classes
from wardlens.operators.matrix import Matrix

_ABSENT_LOG_RATIO = "log1p(-p_positive) - log1p(-p_negative)"
_PRESENT_LOG_RATIO = "ln(p_positive) - ln(p_negative)"


@dataclass(frozen=True)
class NaiveBayesTable:
    """A fitted model with one row of p_positive, p_negative and prior for each of ``size`` features.

    Absent features also affect the score. ``intercept`` is the log odds of a record with no
    features (None if either class is empty), so scoring only needs the features that are present.
    """

    parameters: DataFrame
    size: int
    intercept: float | None

    @classmethod
    def fit(
        cls,
        labelled_bags: DataFrame,
        labels: DataFrame,
        feature_keys: Sequence[str] = FEATURE_KEYS,
    ) -> NaiveBayesTable:
        """Fit with Laplace smoothing. ``labels`` needs one row per record, even without features."""
        n_negative, n_positive = count_classes(labels)
        parameters = storage.materialize(
            labelled_bags.groupBy(*feature_keys).agg(
                F.expr(f"(count_if(label = 1) + 1) / {n_positive + 2} AS p_positive"),
                F.expr(f"(count_if(label = 0) + 1) / {n_negative + 2} AS p_negative"),
                F.lit(n_positive / max(n_positive + n_negative, 1)).alias("prior"),
            )
        )
        size, absent_log_ratio_sum = parameters.selectExpr(
            "count(*)", f"sum({_ABSENT_LOG_RATIO})"
        ).first()
        if not (n_positive and n_negative):
            return cls(parameters, size, None)
        return cls(
            parameters,
            size,
            math.log(n_positive / n_negative) + (absent_log_ratio_sum or 0.0),
        )

    @classmethod
    def fit_matrix(cls, matrix: Matrix) -> NaiveBayesTable:
        """Fit on a labelled matrix. The resulting model is keyed by feature_id."""
        return cls.fit(matrix.entries("label"), matrix.rows, ["feature_id"])

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NaiveBayesTable:
        parameters = storage.load_table(spark, folder, "parameters")
        return cls(
            parameters, **storage.read_json(spark, storage.join(folder, "totals.json"))
        )

    def save(self, folder: str) -> NaiveBayesTable:
        """Save the model and return the stored copy. Its rows also serve as its feature dictionary."""
        stored_parameters = storage.store_table(self.parameters, folder, "parameters")
        metadata = {"size": self.size, "intercept": self.intercept}
        storage.write_json(
            stored_parameters.sparkSession,
            storage.join(folder, "totals.json"),
            metadata,
        )
        return NaiveBayesTable(stored_parameters, **metadata)

    @property
    def feature(self) -> list[str]:
        """The key columns that identify a feature."""
        return self.parameters.drop("p_positive", "p_negative", "prior").columns

    @property
    def weights(self) -> DataFrame:
        """Each feature's contribution to the log odds when present."""
        return self.parameters.selectExpr(
            *self.feature, f"{_PRESENT_LOG_RATIO} - ({_ABSENT_LOG_RATIO}) AS weight"
        )

    def evidence(self, bags: DataFrame, keys: Sequence[str] = PERSON_KEYS) -> DataFrame:
        """Sum the feature weights of each record in ``bags``; unknown features contribute 0."""
        weighted = lookup_join(bags, self.weights, self.feature, "left", self.size)
        return weighted.groupBy(*keys).agg(
            F.expr("coalesce(sum(weight), 0D) AS evidence")
        )

    def log_odds(self, bags: DataFrame, keys: Sequence[str] = PERSON_KEYS) -> DataFrame:
        """Return log_odds per record in ``bags``. Records without features need a null-feature row."""
        log_odds = F.lit(self.intercept).cast("double") + F.col("evidence")
        return self.evidence(bags, keys).select(*keys, log_odds.alias("log_odds"))

    def matrix_log_odds(self, matrix: Matrix) -> DataFrame:
        """Return log_odds for every row of ``matrix``. Requires a model from ``fit_matrix``."""
        return self.log_odds(matrix.entries(*matrix.keys, outer=True), matrix.keys)
