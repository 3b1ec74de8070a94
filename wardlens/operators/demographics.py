"""Encode the person table as numeric model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlens.operators.features import unpivot
from wardlens.operators.matrix import Dictionary, Matrix

NUMERIC_COLUMNS = ("year_of_birth", "month_of_birth")
CATEGORICAL_COLUMNS = ("gender_concept_id", "race_concept_id", "ethnicity_concept_id")
EXCLUDED_COLUMNS = ("person_id", "day_of_birth", "time_of_birth")


def one_hot_encode(
    person: DataFrame, numeric_columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Return person_id, input_name and input_value for each non-null input in the person table.

    ``numeric_columns`` keep their values. Other inputs are categorical and become indicators named
    ``<column>_<value>``. The long format needs no shuffle, even for high-cardinality columns.
    """
    input_columns = [
        column for column in person.columns if column not in EXCLUDED_COLUMNS
    ]
    stack_args = ", ".join(
        (
            f"'{column}', double({column})"
            if column in numeric_columns
            else f"concat('{column}_', string({column})), 1D"
        )
        for column in input_columns
    )
    stack_expr = (
        f"stack({len(input_columns)}, {stack_args}) AS (input_name, input_value)"
    )
    return person.selectExpr("person_id", stack_expr).dropna()


def unpivot_categories(person: DataFrame) -> DataFrame:
    return unpivot(person, CATEGORICAL_COLUMNS)


def build_demographic_matrix(person: DataFrame, dictionary: Dictionary) -> Matrix:
    """Build a matrix of one-hot columns, then numeric columns. Unknown categories are ignored."""
    records = person.select("person_id", *NUMERIC_COLUMNS)
    matrix = dictionary.matrix(unpivot_categories(person), records).append(
        NUMERIC_COLUMNS
    )
    return matrix.with_rows(matrix.rows.drop(*NUMERIC_COLUMNS))
