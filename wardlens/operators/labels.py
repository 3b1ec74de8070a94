"""Build training labels for test status, mortality and the years preceding a death."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.dates import year_of
from wardlens.operators.features import YearExtractor
from wardlens.sources.extract import Tables


def join_report_aggregates(
    person: DataFrame, reports: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return one row per person with named aggregates of their reports, or nulls without reports.

    Reports are aggregated before the join, so duplicates cannot fan out and order does not matter.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    per_person = reports.groupBy("person_id").agg(*agg_exprs)
    return person.select("person_id").join(per_person, "person_id", "left")


def build_status_labels(tables: Tables) -> DataFrame:
    """Return person_id, label, n_results and conflicting. Positive tests take precedence."""
    valid_status = "CASE WHEN status IN (0, 1) THEN status END"
    return join_report_aggregates(
        tables["person"],
        tables["goldstandard"],
        label=F.expr(f"max({valid_status})"),
        lowest=F.expr(f"min({valid_status})"),
        n_results=F.count("*"),
    ).selectExpr(
        "person_id",
        "label",
        "coalesce(n_results, 0) AS n_results",
        "coalesce(lowest < label, false) AS conflicting",
    )


def person_status(tables: Tables) -> DataFrame:
    """Return person_id and label for every person; the label is null without a valid test."""
    return build_status_labels(tables).select("person_id", "label")


def get_labelled_persons(tables: Tables) -> DataFrame:
    """Return person_id and label for persons with a valid test."""
    return person_status(tables).where("label IS NOT NULL")


def build_death_labels(tables: Tables) -> DataFrame:
    """Return person_id, label (1 for any death report, even undated) and the latest death_year."""
    return join_report_aggregates(
        tables["person"],
        tables["death"],
        n_reports=F.count("*"),
        death_year=F.max(year_of("death_date")),
    ).selectExpr("person_id", "int(n_reports IS NOT NULL) AS label", "death_year")


@dataclass(frozen=True)
class DatedOutcome:
    """An outcome recorded in ``table``; ``rule`` aggregates the years of ``date`` per person."""

    table: str = "death"
    date: str = "death_date"
    rule: Callable[[Column], Column] = F.max

    def of_persons(self, tables: Tables, to_year: YearExtractor = year_of) -> DataFrame:
        """Return person_id, has_outcome (1 for any report, even undated) and outcome_year."""
        return join_report_aggregates(
            tables["person"],
            tables[self.table],
            n_reports=F.count("*"),
            outcome_year=self.rule(to_year(self.date)),
        ).selectExpr(
            "person_id", "int(n_reports IS NOT NULL) AS has_outcome", "outcome_year"
        )


def lagged_label(lags: Sequence[int], outcome_year_col: str = "death_year") -> Column:
    """Return a column that is 1 if the outcome year minus event_year is in ``lags``, else 0."""
    years_to_outcome = F.col(outcome_year_col) - F.col("event_year")
    return F.when(years_to_outcome.isin(list(lags)), 1).otherwise(0)


def format_lags(lags: Sequence[int]) -> str:
    return ",".join(map(str, lags))


def count_classes(labelled: DataFrame) -> tuple[int, int]:
    """Return the number of rows with label 0 and with label 1."""
    return tuple(
        labelled.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )


def with_balanced_weights(labelled: DataFrame) -> DataFrame:
    """Add class_size and weight columns; each class's weights sum to the majority class size."""
    n_negative, n_positive = count_classes(labelled)
    with_class_size = labelled.withColumn(
        "class_size", F.expr(f"if(label = 1, {n_positive}L, {n_negative}L)")
    )
    return with_class_size.withColumn(
        "weight", F.try_divide(F.lit(max(n_negative, n_positive)), "class_size")
    )
