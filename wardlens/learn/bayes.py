"""Bernoulli naive Bayes wrapped as a learner, for use in model selection and stacking."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F

from wardlens.learn.base import Learner, Model
from wardlens.operators.matrix import Matrix
from wardlens.operators.naive_bayes import NaiveBayesTable


@dataclass(frozen=True)
class NaiveBayes(Learner):
    """Uses Laplace smoothing over the features seen in training. Any stored entry counts as present."""

    def fit_on(self, matrix: Matrix, parts: Sequence[Model]) -> NaiveBayesModel:
        table = NaiveBayesTable.fit_matrix(matrix)
        fitted_weights = table.weights.toArrow()
        weights = np.zeros(matrix.width)
        weights[fitted_weights["feature_id"].to_numpy()] = fitted_weights[
            "weight"
        ].to_numpy()
        return NaiveBayesModel(weights, table.intercept)


@dataclass(frozen=True, eq=False)
class NaiveBayesModel(Model):
    weights: np.ndarray
    intercept: float | None

    def score(self, matrix: Matrix, column: str = "score") -> Matrix:
        if self.intercept is None:
            return matrix.with_column(column, F.lit(0.0))
        # Pass the weights as one JSON literal so they reach the JVM in one call and are constant-folded.
        weights = F.from_json(F.lit(json.dumps(self.weights.tolist())), "ARRAY<DOUBLE>")
        intercept = F.lit(self.intercept)
        log_odds = F.aggregate(
            "feature_ids", intercept, lambda acc, i: acc + weights[i]
        )
        return matrix.with_column(column, 1 / (1 + F.exp(-log_odds)))
