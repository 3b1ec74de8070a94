"""Jobs that build person and person-year labels, class weights, and train/test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.sampling import DEFAULT_TRAIN_SHARE, in_train
from wardlens.operators import labels
from wardlens.operators.features import PERSON_KEYS, PERSON_YEAR_KEYS, person_years
from wardlens.sources.extract import Extract

LAG_LISTS = ((0,), (1,), (0, 1))


def status_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each person's test status, result count, and a flag for conflicting results."""
    return labels.build_status_labels(Extract(spark, input_dir))


def death_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each person's death label and year of death, if one was reported."""
    return labels.build_death_labels(Extract(spark, input_dir))


def lagged_death_labels(
    spark: SparkSession, input_dir: str, lag_lists: Sequence[Sequence[int]] = LAG_LISTS
) -> DataFrame:
    """For each lag list, label a person-year positive if its years until death are in the list."""
    tables = Extract(spark, input_dir)
    label_structs = (
        F.struct(
            F.lit(labels.format_lags(lags)).alias("lags"),
            labels.lagged_label(lags).alias("label"),
        )
        for lags in lag_lists
    )
    person_years_df = person_years(tables).join(
        labels.build_death_labels(tables), "person_id"
    )
    return person_years_df.select(*PERSON_YEAR_KEYS, F.inline(F.array(*label_structs)))


def balanced_class_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a sample weight per tested person that balances the two status classes."""
    return labels.with_balanced_weights(
        labels.get_labelled_persons(Extract(spark, input_dir))
    )


def monte_carlo_splits(
    spark: SparkSession,
    input_dir: str,
    n_splits: int = 5,
    train_share: float = DEFAULT_TRAIN_SHARE,
) -> DataFrame:
    """Assign each tested person to train or test in each random split used for model selection."""
    persons_df = labels.get_labelled_persons(Extract(spark, input_dir))
    iteration_col = F.expr(f"explode(sequence(0, {n_splits - 1})) AS iteration")
    splits_df = persons_df.select("person_id", iteration_col, "label")
    return splits_df.withColumn(
        "in_train", in_train(PERSON_KEYS, F.col("iteration"), train_share)
    )
