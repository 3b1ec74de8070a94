"""Risk metrics that need no fitted model: per feature, per factor, and aggregated over years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.features import FEATURE_KEYS
from wardlens.operators.joins import lookup_join
from wardlens.operators.matrix import Matrix

# A feature or pair is supported only if it occurs in strictly more records than this.
SUPPORT_THRESHOLD = 20
# A concept is allow-listed if strictly more persons than this have it.
ALLOW_LIST_THRESHOLD = 100
# Floating-point tolerance for comparing sums of factor proportions.
_TOLERANCE = 1e-12


def risk_with_min_support(count: str, threshold: int = SUPPORT_THRESHOLD) -> Column:
    """Return n_positive divided by the ``count`` column if it exceeds ``threshold``, else 0."""
    return F.expr(
        f"CASE WHEN {count} > {threshold} THEN n_positive / {count} ELSE 0D END"
    )


def feature_risk(
    labelled_bags: DataFrame,
    feature_cols: Sequence[str] = FEATURE_KEYS,
    count: str = "n_persons",
    threshold: int = SUPPORT_THRESHOLD,
) -> DataFrame:
    """Return each feature's record count (named by ``count``), n_positive and risk (positive rate)."""
    counts = labelled_bags.groupBy(*feature_cols).agg(
        F.count("*").alias(count), F.sum("label").alias("n_positive")
    )
    return counts.withColumn("risk", risk_with_min_support(count, threshold))


def compute_record_risk(
    matrix: Matrix, threshold: int = SUPPORT_THRESHOLD
) -> DataFrame:
    """Return each record's label, n_features, and the mean_risk and max_risk of its features.

    Risks are computed from the labelled records. The matrix is read twice, so materialize it first.
    """
    labelled = matrix.where("label IS NOT NULL").entries("label")
    risks = feature_risk(labelled, ["feature_id"], threshold=threshold).select(
        "feature_id", "risk"
    )
    entries = matrix.entries(*matrix.keys, "label", outer=True)
    return (
        lookup_join(entries, risks, ["feature_id"], "left", matrix.width)
        .groupBy(*matrix.keys, "label")
        .agg(
            F.expr("int(count(feature_id)) AS n_features"),
            F.expr("avg(coalesce(risk, 0D)) AS mean_risk"),
            F.expr("max(coalesce(risk, 0D)) AS max_risk"),
        )
    )


def aggregate_yearly_risk(
    yearly_scores: DataFrame, max_lag: int | Column = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows of person_id, event_year and score into each person's increase in risk.

    Years within ``max_lag`` of the person's latest year count as recent. risk is the maximum recent
    score minus the maximum earlier score, clipped at 0. Each window partition has one row per year.
    """
    group_cols = ["person_id", *by]
    pivot_year = F.max("event_year").over(Window.partitionBy(*group_cols)) - max_lag
    return (
        yearly_scores.withColumn("pivot_year", pivot_year)
        .groupBy(*group_cols, "pivot_year")
        .agg(
            F.expr("int(count(*)) AS n_years"),
            F.expr(
                "max(score) FILTER (WHERE event_year >= pivot_year) AS recent_score"
            ),
            F.expr(
                "max(score) FILTER (WHERE event_year < pivot_year) AS earlier_score"
            ),
        )
        .withColumn(
            "risk", F.expr("greatest(0D, recent_score - coalesce(earlier_score, 0D))")
        )
    )


def fill_missing_risks(persons: DataFrame, risks: DataFrame) -> DataFrame:
    """Left-join aggregated risks to the key table ``persons``; missing n_years and risk become 0."""
    return persons.join(risks, persons.columns, "left").fillna(0, ["n_years", "risk"])


def compute_factor_weights(mixtures: DataFrame, n_factors: int) -> DataFrame:
    """Compute a risk weight per factor from label and mixture (an array of factor proportions).

    signed_sum adds a factor's proportions in positive records and subtracts those in negative ones.
    With max and min taken over all factors, weight is 1 - (signed_sum - max) / (|max| - |min|), or
    null if the divisor is 0.
    """
    sign = "if(label = 0, -1, 1)"
    sum_exprs = ", ".join(
        f"coalesce(sum({sign} * mixture[{i}]), 0D)" for i in range(n_factors)
    )
    max_sum = F.array_max("sums")
    min_sum = F.array_min("sums")
    divisor = F.abs(max_sum) - F.abs(min_sum)
    weight = F.when(
        F.abs(divisor) > _TOLERANCE, 1 - (F.col("signed_sum") - max_sum) / divisor
    )
    return (
        mixtures.selectExpr(f"array({sum_exprs}) AS sums")
        .selectExpr("sums", "posexplode(sums) AS (factor_id, signed_sum)")
        .select("factor_id", "signed_sum", weight.alias("weight"))
    )


def compute_factor_risk(mixture_col: str, weights: Sequence[float | None]) -> Column:
    """Return the dot product of a mixture and the factor weights, or null if they are undefined."""
    terms = (
        F.col(mixture_col)[i] * F.lit(weight).cast("double")
        for i, weight in enumerate(weights)
    )
    return sum(terms, F.lit(0.0))
