"""DuckDB reference queries for the profiling jobs, with exact counts for the approximate jobs."""

from wardlens.plans.common_sql import (
    ALLOW_LIST_PREDICATE,
    CLINICAL_COLUMNS,
    DEFAULT_COLUMNS,
    EVENT_COLUMNS,
    WIDE_COLUMNS,
    cells,
    year_expr,
)

VOCABULARY_PROFILE = " UNION ALL ".join(f"""
    SELECT split_part('{column}', '.', 1) AS table_name,
        split_part('{column}', '.', 2) AS feature_col,
        count(*) AS n_values, count(*) FILTER (allowed) AS n_allowed
    FROM (SELECT DISTINCT feature_val, {ALLOW_LIST_PREDICATE} AS allowed FROM ({cells((column,))}))
    """ for column in WIDE_COLUMNS)

MATRIX_PROFILE = " UNION ALL ".join(
    f"""(
    WITH cells AS (
            SELECT DISTINCT person_id, feature_col, feature_val FROM ({cells(columns)}) WHERE {predicate}
        ),
        sizes AS (
            SELECT count(feature_val) AS size FROM person LEFT JOIN cells USING (person_id)
            GROUP BY person_id
        )
    SELECT '{setting}' AS setting, count(*) AS n_rows,
        (SELECT count(DISTINCT (feature_col, feature_val)) FROM cells) AS n_cols,
        coalesce(sum(size), 0)::BIGINT AS n_nonzero, count(*) FILTER (size = 0) AS n_empty_rows,
        coalesce(max(size), 0) AS max_row_size
    FROM sizes
    )"""
    for setting, columns, predicate in (
        ("default", DEFAULT_COLUMNS, "true"),
        ("all_columns", WIDE_COLUMNS, "true"),
        ("allow_listed", DEFAULT_COLUMNS, ALLOW_LIST_PREDICATE),
    )
)

DROPPED_EVENT_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
        count(*) - count(DISTINCT {table}_id) AS n_repeats,
        count(*) FILTER (person_id IS NULL OR person_id NOT IN (SELECT person_id FROM person))
            AS n_no_person,
        count(*) FILTER (feature_val IS NULL) AS n_no_concept,
        count(*) FILTER (feature_val IS NOT NULL AND NOT {ALLOW_LIST_PREDICATE}) AS n_not_allowed,
        count(*) FILTER ({year_expr(date_col)} IS NULL) AS n_no_year
    FROM (SELECT *, '{concept_col}' AS feature_col, {concept_col} AS feature_val FROM {table})
    """ for table, (concept_col, date_col) in EVENT_COLUMNS.items())

EXACT_CONCEPT_PREVALENCE = f"""
SELECT feature_col, feature_val AS concept_id, count(DISTINCT person_id) AS n_persons
FROM ({cells(CLINICAL_COLUMNS)}) WHERE person_id IS NOT NULL GROUP BY ALL
"""

EXACT_COLUMN_PROFILE = f"""
SELECT feature_col, count(*) AS n_rows, count(DISTINCT feature_val) AS n_values,
    count(DISTINCT person_id) AS n_persons, count(DISTINCT (person_id, feature_val)) AS n_nonzero
FROM ({cells(DEFAULT_COLUMNS)}) WHERE person_id IS NOT NULL GROUP BY ALL
"""
