"""Monte Carlo cross-validation: compare candidates on shared random splits by held-out ROC AUC."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from wardlens.functions.sampling import DEFAULT_TRAIN_SHARE, in_train
from wardlens.learn.base import (
    Learner,
    Model,
    fit_all,
    score_all,
    group_by_shared_families,
)
from wardlens.operators.auc import mark_best_candidate, roc_auc
from wardlens.operators.labels import count_classes
from wardlens.operators.matrix import Matrix
from wardlens.operators.risk import aggregate_yearly_risk
from wardlens.session import run_concurrently, create_local_dataframe
from wardlens.sinks.upserts import UpsertTable
from wardlens.storage import materialize

# Transforms held-out rows with a ``model`` index and ``score`` into the rows used to compute AUC.
ScoreEvaluator = Callable[[DataFrame], DataFrame]
TrialOutcome = tuple[int, int, float | None]

_RESULT_COLUMNS = ("target", "candidate", "n_records", "n_positive", "auc", "selected")
_OUTCOME_SCHEMA = "n_train BIGINT, n_test BIGINT, auc DOUBLE"
_JOURNAL_SCHEMA = f"trial STRING, {_OUTCOME_SCHEMA}"


@dataclass(frozen=True)
class CrossValidation:
    """Cross-validation over ``n_splits`` random splits, each shared by all candidates.

    If ``results_dir`` is set, trial outcomes are persisted as their fits finish. A later run on the
    same rows reproduces the splits and runs only the missing trials.
    """

    n_splits: int = 1
    train_share: float = DEFAULT_TRAIN_SHARE
    results_dir: str | None = None

    def trials(
        self,
        matrix: Matrix,
        candidates: Mapping[str, Learner],
        evaluator: ScoreEvaluator | None = None,
    ) -> DataFrame:
        """Evaluate every candidate on every split and return one row per trial.

        The columns are position, candidate, iteration, n_train, n_test and auc. auc is null if the
        training or test set is missing a class.
        """
        journal = _TrialJournal(matrix, self.train_share, self.results_dir)

        def run_task(task: tuple[int, list[Learner]]) -> None:
            journal.record(*task, self._evaluate(matrix, *task, evaluator))

        pending_tasks = [
            (iteration, learners)
            for iteration in range(self.n_splits)
            for learners in group_by_shared_families(
                learner
                for learner in candidates.values()
                if journal.outcome(iteration, learner) is None
            )
        ]
        run_concurrently(matrix.spark, run_task, pending_tasks)
        rows = (
            (position, name, iteration, *journal.outcome(iteration, learner))
            for position, (name, learner) in enumerate(candidates.items())
            for iteration in range(self.n_splits)
        )
        schema = f"position INT, candidate STRING, iteration INT, {_OUTCOME_SCHEMA}"
        return create_local_dataframe(matrix.spark, rows, schema)

    def grounds(self, n_candidates: int, auc: float | None) -> dict[str, float] | None:
        """Return selection metadata to store with the best model, or None if there are no splits."""
        split_params = {"n_splits": self.n_splits, "train_share": self.train_share}
        return (
            {"n_candidates": n_candidates, "auc": auc, **split_params}
            if self.n_splits
            else None
        )

    def _evaluate(
        self,
        matrix: Matrix,
        iteration: int,
        learners: list[Learner],
        evaluator: ScoreEvaluator | None,
    ) -> list[TrialOutcome]:
        is_train = in_train(matrix.keys, iteration, self.train_share)
        train = matrix.where(is_train)
        test = matrix.where(~is_train)
        train_class_counts = count_classes(train.rows)
        n_test = test.rows.count()
        aucs = {}
        if all(train_class_counts):
            fitted = fit_all(learners, train)
            scored_df = score_all([fitted[learner] for learner in learners], test).rows
            scores_df = scored_df.select(
                "*", F.posexplode("scores").alias("model", "score")
            )
            auc_df = roc_auc(
                evaluator(scores_df) if evaluator else scores_df, ["model"]
            )
            aucs = dict(auc_df.select("model", "auc").collect())
        return [
            (sum(train_class_counts), n_test, aucs.get(index))
            for index in range(len(learners))
        ]


def summarize_trials(trials_df: DataFrame) -> DataFrame:
    """Add mean_auc, std_auc and selected columns.

    The highest mean AUC is selected regardless of variance. Ties go to the last candidate.
    """
    # Sum in split order so that candidates with equal results get exactly equal means.
    ordered_window = Window.partitionBy("position").orderBy("iteration")
    window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    auc_stats = {
        "mean_auc": F.avg("auc").over(window),
        "std_auc": F.stddev_pop("auc").over(window),
    }
    return mark_best_candidate(trials_df.withColumns(auc_stats), "position", "mean_auc")


@dataclass(frozen=True)
class Target:
    """A labeled matrix with an optional evaluator (``judge``) that transforms scores before AUC."""

    matrix: Matrix
    judge: ScoreEvaluator | None = None


@dataclass(frozen=True)
class Selection:
    """The ``compare`` results, the best row, its model and the selection metadata (``grounds``)."""

    results: DataFrame
    best: Row
    model: Model
    grounds: dict[str, float] | None


def compare(
    targets: Mapping[str, Target],
    candidates: Mapping[str, Learner],
    validation: CrossValidation,
) -> DataFrame:
    """Cross-validate every candidate on every target and return one row per pair.

    The columns are target, candidate, n_records, n_positive, auc (mean over splits) and selected.
    """

    def run_target_trials(index: int) -> DataFrame:
        name, target = list(targets.items())[index]
        trials_df = validation.trials(target.matrix, candidates, target.judge)
        position = F.col("position") + index * len(candidates)
        return _add_target_columns(
            trials_df.withColumn("position", position), name, target
        )

    spark = next(iter(targets.values())).matrix.spark
    trials_df = reduce(
        DataFrame.union, run_concurrently(spark, run_target_trials, range(len(targets)))
    )
    summary_df = summarize_trials(trials_df).where("iteration = 0")
    return summary_df.withColumn("auc", F.col("mean_auc")).select(*_RESULT_COLUMNS)


def select_model(
    targets: Matrix | Mapping[str, Target],
    candidates: Mapping[str, Learner],
    validation: CrossValidation = CrossValidation(),
) -> Selection:
    """Compare the candidates and refit the best on all rows. With no splits, fit the first one."""
    targets = {"": Target(targets)} if isinstance(targets, Matrix) else targets
    require_both_classes(*(target.matrix for target in targets.values()))
    if validation.n_splits:
        results_df = compare(targets, candidates, validation)
    else:
        name, target = next(iter(targets.items()))
        schema = "candidate STRING, auc DOUBLE, selected BOOLEAN"
        default_df = create_local_dataframe(
            target.matrix.spark, [(next(iter(candidates)), None, True)], schema
        )
        results_df = _add_target_columns(default_df, name, target).select(
            *_RESULT_COLUMNS
        )
    best = get_best_result(results_df)
    model = candidates[best.candidate].fit(targets[best.target].matrix)
    return Selection(
        results_df, best, model, validation.grounds(len(candidates), best.auc)
    )


def compute_split_scores(
    matrix: Matrix, candidates: Mapping[str, Learner], train_share: float
) -> DataFrame:
    """Score the training and test rows of one shared split, for inspecting a comparison.

    Returns one row per candidate and record with the keys, label, held_out, score, the held-out auc
    and selected.
    """
    require_both_classes(matrix)
    matrix = matrix.with_column("held_out", ~in_train(matrix.keys, 0, train_share))
    fitted = fit_all(candidates.values(), matrix.where("NOT held_out"))
    scored_df = score_all(
        [fitted[learner] for learner in candidates.values()], matrix
    ).rows
    record_cols = (*matrix.keys, "label", "held_out")
    scores_df = materialize(
        scored_df.select(
            *record_cols, F.posexplode("scores").alias("position", "score")
        )
    )
    aucs = dict(
        roc_auc(scores_df.where("held_out"), ["position"])
        .select("position", "auc")
        .collect()
    )
    rows = (
        (position, name, aucs.get(position)) for position, name in enumerate(candidates)
    )
    results_df = create_local_dataframe(
        matrix.spark, rows, "position INT, candidate STRING, auc DOUBLE"
    )
    joined_df = scores_df.join(
        F.broadcast(mark_best_candidate(results_df, "position")), "position"
    )
    return joined_df.select("candidate", *record_cols, "score", "auc", "selected")


def require_both_classes(*matrices: Matrix) -> None:
    if not any(all(count_classes(matrix.rows)) for matrix in matrices):
        raise ValueError("training needs both positive and negative records")


def get_best_result(results_df: DataFrame) -> Row:
    best = results_df.where("selected").first()
    if best is None:
        raise ValueError(
            "no split has both classes on both sides, so no candidate can be judged"
        )
    return best


def make_risk_increase_evaluator(max_lag: int) -> ScoreEvaluator:
    """Build an evaluator that compares each person's yearly risk increase with ``has_outcome``."""

    def evaluate(scores_df: DataFrame) -> DataFrame:
        risk_df = aggregate_yearly_risk(scores_df, max_lag, by=["model", "has_outcome"])
        return risk_df.selectExpr("model", "has_outcome AS label", "risk AS score")

    return evaluate


def _add_target_columns(results_df: DataFrame, name: str, target: Target) -> DataFrame:
    negatives, positives = count_classes(target.matrix.rows)
    count_exprs = (
        f"{negatives + positives}L AS n_records",
        f"{positives}L AS n_positive",
    )
    return results_df.selectExpr("*", *count_exprs).withColumn("target", F.lit(name))


class _TrialJournal:
    """Cache of completed trials, keyed by a hash of the rows, split and learner parameters."""

    def __init__(self, matrix: Matrix, train_share: float, folder: str | None):
        self._lock = threading.Lock()
        self._table = None
        self._outcomes = {}
        self._context = ""
        if folder is not None:
            self._table = UpsertTable(matrix.spark, folder, _JOURNAL_SCHEMA)
            self._outcomes = {
                row.trial: row[1:] for row in self._table.read().collect()
            }
            content_hash = F.bit_xor(F.xxhash64(*matrix.rows.columns))
            self._context = f"{matrix.rows.agg(content_hash).first()[0]}/{train_share}"

    def outcome(self, iteration: int, learner: Learner) -> TrialOutcome | None:
        return self._outcomes.get(self._trial(iteration, learner))

    def record(
        self, iteration: int, learners: list[Learner], outcomes: Sequence[TrialOutcome]
    ) -> None:
        trial_ids = [self._trial(iteration, learner) for learner in learners]
        with self._lock:
            self._outcomes.update(zip(trial_ids, outcomes))
            if self._table is not None:
                rows = (
                    (trial_id, *outcome)
                    for trial_id, outcome in zip(trial_ids, outcomes)
                )
                self._table.upsert(
                    create_local_dataframe(self._table.spark, rows, _JOURNAL_SCHEMA)
                )

    def _trial(self, iteration: int, learner: Learner) -> str:
        return hashlib.sha256(
            f"{self._context}/{iteration}/{learner!r}".encode()
        ).hexdigest()
