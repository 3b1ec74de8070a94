"""Base classes for learners and models, and helpers to fit and score them in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.sparse import SparseRows, to_list_array
from wardlens.operators.matrix import Matrix
from wardlens.session import run_concurrently, ship_package

Item = TypeVar("Item")

# Models store a few values per feature and are sent to every task, so the feature count is capped.
MAX_WIDTH = 1_000_000


class Model:
    """A fitted classifier. Subclasses implement ``score``, ``score_together`` or both."""

    def score(self, matrix: Matrix, column: str = "score") -> Matrix:
        """Add each row's positive-class score as ``column``."""
        return self.score_together([self], matrix, column).with_column(
            column, F.col(column)[0]
        )

    @staticmethod
    def score_together(models: Sequence[Model], matrix: Matrix, column: str) -> Matrix:
        """Add the scores of several models from the same family as the array ``column``."""
        score_cols = [f"{column}_{position}" for position in range(len(models))]
        for model, score_col in zip(models, score_cols):
            matrix = model.score(matrix, score_col)
        return matrix.with_rows(
            matrix.rows.withColumn(column, F.array(*score_cols)).drop(*score_cols)
        )


class Learner:
    """A hashable model configuration. Subclasses implement ``fit_on`` or ``fit_together``."""

    @property
    def parts(self) -> tuple[Learner, ...]:
        """The learners this one depends on, which must be fitted first on the same rows."""
        return ()

    def fit(self, matrix: Matrix) -> Model:
        """Fit on a matrix with a 0/1 ``label``. Materialize it first, as it is read several times."""
        return fit_all([self], matrix)[self]

    def fit_on(self, matrix: Matrix, parts: Sequence[Model]) -> Model:
        raise NotImplementedError

    @staticmethod
    def fit_together(
        learners: Sequence[Learner], matrix: Matrix, fitted: Mapping[Learner, Model]
    ) -> list[Model]:
        """Fit several learners from the same family, whose dependencies are already in ``fitted``."""

        def fit_one(learner: Learner) -> Model:
            return learner.fit_on(matrix, [fitted[part] for part in learner.parts])

        return run_concurrently(matrix.spark, fit_one, learners)


def fit_all(learners: Iterable[Learner], matrix: Matrix) -> dict[Learner, Model]:
    """Fit the learners and their dependencies, deduplicating equal learners and batching by family.

    Families that no composite learner depends on run concurrently, so they don't block composites.
    """
    if matrix.width > MAX_WIDTH:
        raise ValueError(
            f"{matrix.width} features are too many to fit on; apply allow-lists"
        )
    pending = list(dict.fromkeys(_flatten_learners(learners)))
    upstream_families = {
        part.fit_together for learner in pending for part in learner.parts
    }
    groups = group_by_key(
        pending,
        lambda learner: bool(learner.parts)
        or learner.fit_together in upstream_families,
    )
    fitted = run_concurrently(
        matrix.spark, lambda group: _fit_in_dependency_order(group, matrix), groups
    )
    return {learner: model for models in fitted for learner, model in models.items()}


def _fit_in_dependency_order(
    pending: list[Learner], matrix: Matrix
) -> dict[Learner, Model]:
    fitted: dict[Learner, Model] = {}

    def fit_family(family: list[Learner]) -> dict[Learner, Model]:
        return dict(zip(family, family[0].fit_together(family, matrix, fitted)))

    while pending:
        ready = [
            learner
            for learner in pending
            if all(part in fitted for part in learner.parts)
        ]
        families = group_by_key(ready, lambda learner: learner.fit_together)
        for models in run_concurrently(matrix.spark, fit_family, families):
            fitted.update(models)
        pending = [learner for learner in pending if learner not in fitted]
    return fitted


def group_by_shared_families(learners: Iterable[Learner]) -> list[list[Learner]]:
    """Group learners that have the same base families and are therefore best fitted together."""

    def get_base_families(learner: Learner) -> frozenset:
        return frozenset(
            node.fit_together for node in _flatten_learners([learner]) if not node.parts
        )

    return group_by_key(dict.fromkeys(learners), get_base_families)


def score_all(
    models: Sequence[Model], matrix: Matrix, column: str = "scores"
) -> Matrix:
    """Add the scores of all models as the array ``column``, preserving model order."""
    families = group_by_key(
        range(len(models)), lambda position: models[position].score_together
    )
    if len(families) == 1:
        return models[0].score_together(models, matrix, column)
    family_cols = [
        f"{column}_family_{family_index}" for family_index in range(len(families))
    ]
    score_exprs = {}
    for family_col, positions in zip(family_cols, families):
        family = [models[position] for position in positions]
        matrix = family[0].score_together(family, matrix, family_col)
        score_exprs |= {
            position: f"{family_col}[{index}]"
            for index, position in enumerate(positions)
        }
    scores = F.expr(
        f"array({', '.join(score_exprs[position] for position in sorted(score_exprs))})"
    )
    return matrix.with_rows(matrix.rows.withColumn(column, scores).drop(*family_cols))


def per_row(matrix: Matrix, batch_fn: Callable[[SparseRows], np.ndarray]) -> Column:
    """Build an array column with an Arrow UDF; ``batch_fn`` returns one vector per row of a batch."""
    ship_package(matrix.spark)

    @F.arrow_udf("array<double>")
    def apply_model(*inputs: pa.Array) -> pa.Array:
        return to_list_array(batch_fn(SparseRows.from_arrow(*inputs)))

    # The UDF is deterministic, but without this flag Spark would re-evaluate it in every filter.
    return apply_model.asNondeterministic()(*matrix.inputs)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))


def group_by_key(
    items: Iterable[Item], key: Callable[[Item], object]
) -> list[list[Item]]:
    groups: dict[object, list[Item]] = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return list(groups.values())


def _flatten_learners(learners: Iterable[Learner]) -> Iterable[Learner]:
    for learner in learners:
        yield from _flatten_learners(learner.parts)
        yield learner
