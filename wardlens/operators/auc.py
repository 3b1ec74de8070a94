"""Area under the ROC curve per group, computed exactly or from quantile sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_POINTS = 200
SKETCH_ACCURACY = 2000


def roc_auc(
    scored_df: DataFrame, by: Sequence[str] = (), score_col: str = "score"
) -> DataFrame:
    """Compute n_positive, n_negative and auc per group, from rows with a score and a 0/1 label.

    auc is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting half, or null if a class is empty. Rows with a null score are ignored.

    Equal scores are pre-aggregated before the shuffle. The distinct scores are range-partitioned
    and ranked in parallel, and only per-partition totals are combined, so no task has to process
    an entire group.
    """
    scored_df = scored_df.where(F.col(score_col).isNotNull())
    counts = scored_df.groupBy(*by, score_col).agg(
        F.expr("count_if(label = 1) AS positive"),
        F.expr("count_if(label = 0) AS negative"),
    )
    ranges = counts.repartitionByRange(*by, score_col).withColumn(
        "part", F.spark_partition_id()
    )
    ranges = ranges.withColumn(
        "half_wins", F.expr("CAST(positive AS DECIMAL(19)) * negative")
    )
    totals = _merge_score_ranges(
        _merge_score_ranges(ranges, [*by, "part"], score_col), by, "part"
    )
    return totals.selectExpr(
        *by,
        "coalesce(positive, 0) AS n_positive",
        "coalesce(negative, 0) AS n_negative",
        "try_divide(double(half_wins), 2D * positive * negative) AS auc",
    )


def _merge_score_ranges(
    ranges: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge disjoint score ranges. A range's positives outrank all negatives in lower ranges."""
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = ranges.withColumn(
        "below", F.sum("negative").over(cumulative_window) - F.col("negative")
    )
    return ranked.groupBy(*by).agg(
        F.expr(
            "sum(half_wins + CAST(2 * positive AS DECIMAL(19)) * below) AS half_wins"
        ),
        F.sum("positive").alias("positive"),
        F.sum("negative").alias("negative"),
    )


def approx_roc_auc(
    scored_df: DataFrame, by: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Compute n_positive, n_negative and approx_auc per group that has both classes.

    To avoid sorting the input, each class is summarised by evenly spaced quantiles from a mergeable
    sketch. The error is at most 1 / SKETCH_POINTS + 2 / SKETCH_ACCURACY, which is 0.006.
    """
    percentiles_sql = ", ".join(
        f"{(point + 0.5) / SKETCH_POINTS}D" for point in range(SKETCH_POINTS)
    )
    class_sketches = scored_df.groupBy(*by, "label").agg(
        F.count("*").alias("size"),
        F.expr(
            f"percentile_approx({score_col}, array({percentiles_sql}), {SKETCH_ACCURACY}) AS points"
        ),
    )
    points = class_sketches.select(
        *by, "label", "size", F.explode("points").alias("point")
    )
    rank_window = Window.partitionBy(*by).orderBy("point")
    mean_rank = (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2
    min_rank_sum = SKETCH_POINTS * (SKETCH_POINTS + 1) / 2
    rank_sum = F.expr("sum(mean_rank) FILTER (WHERE label = 1)")
    return (
        points.withColumn("mean_rank", mean_rank)
        .groupBy(*by)
        .agg(
            F.expr("max(size) FILTER (WHERE label = 1) AS n_positive"),
            F.expr("max(size) FILTER (WHERE label = 0) AS n_negative"),
            ((rank_sum - min_rank_sum) / SKETCH_POINTS**2).alias("approx_auc"),
        )
        .where("n_positive > 0 AND n_negative > 0")
    )


def mark_best_candidate(
    results: DataFrame, position_col: str, auc_col: str = "auc"
) -> DataFrame:
    """Add a ``selected`` flag for the candidate with the highest AUC. Evaluates ``results`` twice.

    Ties go to the highest ``position_col``. If every AUC is missing, no candidate is selected.
    """
    best = (
        results.dropna(subset=auc_col)
        .orderBy(F.desc(auc_col), F.desc(position_col))
        .first()
    )
    selected = (
        F.lit(False) if best is None else F.col(position_col) == best[position_col]
    )
    return results.withColumn("selected", selected)
