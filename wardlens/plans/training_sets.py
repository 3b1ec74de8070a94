"""Build labelled feature matrices and their feature dictionaries for the modelling jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wardlens.functions.dates import year_of
from wardlens.operators.features import (
    MORTALITY_COLUMNS,
    PERSON_YEAR_KEYS,
    YEARLY_COLUMNS,
    YEARLY_DEMOGRAPHICS,
    YearExtractor,
    extract_dated_cells,
    deduplicate_cells,
    extract_feature_cells,
    unpivot,
)
from wardlens.operators.labels import (
    DatedOutcome,
    build_death_labels,
    lagged_label,
    person_status,
)
from wardlens.operators.matrix import Dictionary, Matrix, build_matrix
from wardlens.sources.allow_lists import read_allow_lists
from wardlens.sources.extract import Tables

# Returns one row per person, with columns person_id and label (0, 1 or null).
LabelRule = Callable[[Tables], DataFrame]


def build_status_dataset(
    tables: Tables, label_rule: LabelRule = person_status
) -> tuple[Matrix, Dictionary]:
    """Build a dataset of tested persons labelled by status, using all features in the tables."""
    return build_matrix(
        extract_feature_cells(tables), label_rule(tables).where("label IS NOT NULL")
    )


def build_population_dataset(tables: Tables) -> tuple[Matrix, Dictionary]:
    """Build a dataset of all persons labelled by status, which is null for untested persons."""
    return build_matrix(extract_feature_cells(tables), person_status(tables))


def build_mortality_dataset(
    tables: Tables, allow_list_dir: str | None = None
) -> tuple[Matrix, Dictionary]:
    """Build a dataset of all persons with death labels. Allow-lists apply only via the dictionary."""
    cells = extract_feature_cells(tables, MORTALITY_COLUMNS)
    vocabulary = deduplicate_cells(cells.drop("person_id"))
    dictionary = Dictionary.of(
        read_allow_lists(tables, allow_list_dir).keep(vocabulary)
    )
    labels = build_death_labels(tables).drop("death_year")
    return dictionary.matrix(cells, labels).materialized(), dictionary


def build_yearly_matrix(
    tables: Tables, dictionary: Dictionary, to_year: YearExtractor = year_of
) -> Matrix:
    """Build one row per person-year, even if none of its features are in the dictionary."""
    person_df = tables["person"]
    event_matrix = dictionary.matrix(
        extract_dated_cells(tables, to_year=to_year), keys=PERSON_YEAR_KEYS
    )
    static_matrix = dictionary.matrix(
        unpivot(person_df, YEARLY_DEMOGRAPHICS), person_df.select("person_id")
    )
    joined_df = event_matrix.rows.join(
        static_matrix.rows.toDF("person_id", "static_ids"), "person_id"
    )
    feature_ids_expr = "sort_array(concat(feature_ids, static_ids)) AS feature_ids"
    return event_matrix.with_rows(
        joined_df.selectExpr(*PERSON_YEAR_KEYS, feature_ids_expr)
    )


def build_yearly_dataset(
    tables: Tables,
    outcome: DatedOutcome = DatedOutcome(),
    to_year: YearExtractor = year_of,
) -> tuple[Matrix, Dictionary]:
    """Build an unlabelled person-year dataset with each person's has_outcome and outcome_year."""
    dictionary = Dictionary.of(extract_feature_cells(tables, YEARLY_COLUMNS))
    matrix = build_yearly_matrix(tables, dictionary, to_year)
    outcomes = outcome.of_persons(tables, to_year)
    return (
        matrix.with_rows(matrix.rows.join(outcomes, "person_id")).materialized(),
        dictionary,
    )


def with_lagged_label(yearly_matrix: Matrix, lags: Sequence[int]) -> Matrix:
    return yearly_matrix.with_column("label", lagged_label(lags, "outcome_year"))
