"""Composite models: stacking, and classifiers or k-NN voting on neural network embeddings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.learn.base import Learner, Model, group_by_key, score_all
from wardlens.learn.net import NetModel, NeuralNet
from wardlens.learn.spark_ml import SparkBoosting
from wardlens.operators.matrix import Matrix
from wardlens.operators.neighbours import nearest_neighbours, compute_neighbour_votes
from wardlens.operators.similarity import get_dense_space
from wardlens.session import run_concurrently
from wardlens.storage import materialize

# A trained network's embeddings are nearly collinear, so ranking similarities needs high precision.
ROUNDING_DECIMALS = 12


@dataclass(frozen=True)
class Stack(Learner):
    """Fits the ``final`` learner on the in-sample probabilities predicted by ``bases``.

    With ``keep_features``, the original features are passed through alongside those probabilities.
    """

    bases: tuple[Learner, ...]
    final: Learner = SparkBoosting()
    keep_features: bool = False

    @property
    def parts(self) -> tuple[Learner, ...]:
        return self.bases

    def fit_on(self, matrix: Matrix, parts: Sequence[Model]) -> StackModel:
        inputs = _build_stacked_inputs(parts, matrix, "base_scores", self.keep_features)
        return StackModel(
            list(parts), self.final.fit(inputs.materialized()), self.keep_features
        )


@dataclass(frozen=True, eq=False)
class StackModel(Model):
    bases: list[Model]
    final: Model
    keep_features: bool

    def score(self, matrix: Matrix, column: str = "score") -> Matrix:
        """Add the score as ``column`` and the base model probabilities as the array ``<column>_bases``."""
        stashed = _stash_inputs(matrix, column)
        inputs = _build_stacked_inputs(
            self.bases, stashed, f"{column}_bases", self.keep_features
        )
        return _restore_inputs(self.final.score(inputs, column), matrix, column)


@dataclass(frozen=True)
class OnEmbedding(Learner):
    """Fits the ``final`` learner using only the last hidden layer of a fitted ``net`` as features."""

    net: NeuralNet = NeuralNet()
    final: Learner = SparkBoosting()

    @property
    def parts(self) -> tuple[Learner, ...]:
        return (self.net,)

    def fit_on(self, matrix: Matrix, parts: Sequence[NetModel]) -> OnEmbeddingModel:
        (net,) = parts
        return OnEmbeddingModel(
            net, self.final.fit(_build_embedding_matrix(net, matrix).materialized())
        )


@dataclass(frozen=True, eq=False)
class OnEmbeddingModel(Model):
    net: NetModel
    final: Model

    def score(self, matrix: Matrix, column: str = "score") -> Matrix:
        """Add the score as ``column``, along with the output columns of ``NetModel.embed``."""
        inputs = _build_embedding_matrix(self.net, _stash_inputs(matrix, column))
        return _restore_inputs(self.final.score(inputs, column), matrix, column)


@dataclass(frozen=True)
class EmbeddingNeighbours(Learner):
    """Scores a row by the mean vote of its ``k`` nearest training rows in a network's embedding space.

    A training row's vote is the probability predicted by ``voter`` (the network itself by default),
    or its true label if ``vote_labels`` is set. ``metric`` is cosine, euclidean or manhattan.
    """

    net: NeuralNet = NeuralNet()
    k: int = 7
    voter: Learner | None = None
    vote_labels: bool = False
    metric: str = "cosine"

    @property
    def parts(self) -> tuple[Learner, ...]:
        return (self.net,) if self.voter is None else (self.net, self.voter)

    @staticmethod
    def fit_together(
        learners: Sequence[EmbeddingNeighbours],
        matrix: Matrix,
        fitted: Mapping[Learner, Model],
    ) -> list[Model]:
        """Fit the learners. Those differing only in ``k`` share a voters DataFrame and a k-NN search."""
        voters_by_key = {}
        for learner in learners:
            if (key := (learner.parts, learner.vote_labels)) not in voters_by_key:
                voters_by_key[key] = learner._voters(
                    matrix, *(fitted[part] for part in learner.parts)
                )
        return [
            EmbeddingNeighboursModel(
                fitted[learner.net],
                voters_by_key[learner.parts, learner.vote_labels],
                learner.k,
                learner.metric,
            )
            for learner in learners
        ]

    def _voters(
        self, matrix: Matrix, net: NetModel, voter: Model | None = None
    ) -> DataFrame:
        vote_col = "label" if self.vote_labels else "vote" if voter else "net_score"
        embedded_df = net.embed(voter.score(matrix, "vote") if voter else matrix).rows
        return embedded_df.select(_row_id(matrix), "embedding", vote_col).toDF(
            "id", "vector", "value"
        )


@dataclass(frozen=True, eq=False)
class EmbeddingNeighboursModel(Model):
    """A k-NN model whose training rows remain a DataFrame, even when the model is saved."""

    net: NetModel
    voters: DataFrame
    k: int
    metric: str = "cosine"

    @staticmethod
    def score_together(
        models: Sequence[EmbeddingNeighboursModel], matrix: Matrix, column: str
    ) -> Matrix:
        matrix = matrix.with_column("id", _row_id(matrix)).materialized()

        def compute_votes(variants: list[EmbeddingNeighboursModel]) -> DataFrame:
            k_values = [variant.k for variant in variants]
            embedded_df = variants[0].net.embed(matrix).rows
            # Materialize first: embedding and searching in one stage would need two Python workers per task.
            queries_df = materialize(
                embedded_df.selectExpr("id", "embedding AS vector")
            )
            space = get_dense_space(variants[0].metric)
            neighbours_df = nearest_neighbours(
                queries_df, variants[0].voters, max(k_values), space, ROUNDING_DECIMALS
            )
            vote_exprs = (
                f"votes[{i}] AS {column}_{models.index(v)}"
                for i, v in enumerate(variants)
            )
            return materialize(
                compute_neighbour_votes(neighbours_df, k_values).selectExpr(
                    "id", *vote_exprs
                )
            )

        scored_df = matrix.rows
        groups = group_by_key(models, lambda model: (id(model.voters), model.metric))
        for votes_df in run_concurrently(matrix.spark, compute_votes, groups):
            scored_df = scored_df.join(votes_df, "id", "left")
        score_cols = [f"{column}_{position}" for position in range(len(models))]
        return matrix.with_rows(
            scored_df.withColumn(column, F.array(*score_cols)).drop("id", *score_cols)
        )


def _build_stacked_inputs(
    bases: Sequence[Model], matrix: Matrix, column: str, keep_features: bool
) -> Matrix:
    scored = score_all(bases, matrix, column)
    if keep_features:
        return scored.append(
            [f"{column}[{position}]" for position in range(len(bases))]
        )
    return Matrix.from_dense(scored.rows, column, len(bases), matrix.keys)


def _build_embedding_matrix(net: NetModel, matrix: Matrix) -> Matrix:
    return Matrix.from_dense(
        net.embed(matrix).rows, "embedding", net.embedding_width, matrix.keys
    )


def _stash_inputs(matrix: Matrix, column: str) -> Matrix:
    return matrix.with_column(f"{column}_inputs", F.struct(*matrix.inputs))


def _restore_inputs(scored: Matrix, original: Matrix, column: str) -> Matrix:
    """Restore the feature columns of ``original`` so that other models can score the same rows."""
    restored_df = scored.rows.drop(*scored.inputs).select("*", f"{column}_inputs.*")
    return original.with_rows(restored_df.drop(f"{column}_inputs"))


def _row_id(matrix: Matrix) -> Column:
    return F.col(matrix.keys[0]) if len(matrix.keys) == 1 else F.xxhash64(*matrix.keys)
