"""DuckDB SQL fragments, mostly CTEs, shared by the jobs' reference queries.

Column lists are deliberately duplicated here so the SQL independently checks the library's lists.
"""

# Feature columns, qualified as table.column.
CLINICAL_COLUMNS = (
    "condition_occurrence.condition_concept_id",
    "procedure_occurrence.procedure_concept_id",
    "drug_exposure.drug_concept_id",
    "measurement.measurement_concept_id",
    "observation.observation_concept_id",
)
VISIT_COLUMNS = (
    *CLINICAL_COLUMNS,
    "visit_occurrence.visit_concept_id",
    "visit_occurrence.visit_type_concept_id",
)
YEARLY_DEMOGRAPHICS = (
    "person.year_of_birth",
    "person.gender_concept_id",
    "person.race_concept_id",
)
MORTALITY_COLUMNS = (
    *VISIT_COLUMNS,
    *YEARLY_DEMOGRAPHICS,
    "person.ethnicity_concept_id",
)
DEFAULT_COLUMNS = (
    *MORTALITY_COLUMNS,
    "device_exposure.device_concept_id",
    "device_exposure.device_type_concept_id",
)
WIDE_COLUMNS = (
    *DEFAULT_COLUMNS,
    "person.location_id",
    "visit_occurrence.visit_source_concept_id",
)

# Main concept column and date column of each event table.
EVENT_COLUMNS = {
    "visit_occurrence": ("visit_concept_id", "visit_start_date"),
    "condition_occurrence": ("condition_concept_id", "condition_start_date"),
    "procedure_occurrence": ("procedure_concept_id", "procedure_date"),
    "drug_exposure": ("drug_concept_id", "drug_exposure_start_date"),
    "measurement": ("measurement_concept_id", "measurement_date"),
    "observation": ("observation_concept_id", "observation_date"),
    "device_exposure": ("device_concept_id", "drug_exposure_start_date"),
}
DATED_TABLES = (
    "condition_occurrence",
    "procedure_occurrence",
    "drug_exposure",
    "measurement",
)


def cells(columns: tuple[str, ...], key_col: str = "person_id") -> str:
    return " UNION ALL ".join(
        f"SELECT {key_col}, '{table}' AS table_name, '{column}' AS feature_col,"
        f" {column}::BIGINT AS feature_val FROM {table} WHERE {column} IS NOT NULL"
        for table, column in (name.split(".") for name in columns)
    )


def bags(columns: tuple[str, ...] = DEFAULT_COLUMNS) -> str:
    return f"""
    cells AS ({cells(columns)}),
    bags AS (
        SELECT DISTINCT person_id, feature_col, feature_val
        FROM cells SEMI JOIN person USING (person_id)
    )"""


def dictionary(relation: str) -> str:
    return f"""
    dictionary AS (
        SELECT *, (row_number() OVER (ORDER BY feature_col, feature_val) - 1)::INT AS feature_id
        FROM (SELECT DISTINCT feature_col, feature_val FROM {relation})
    )"""


def year_expr(date_col: str) -> str:
    return f"CASE WHEN regexp_matches({date_col}, '^[0-9]{{4}}') THEN left({date_col}, 4)::INT END"


def auc(relation: str, group_by: str) -> str:
    """Build a query for the rank-sum AUC per group of a relation with label and score columns."""
    return f"""
    SELECT {group_by}, count_if(label = 1)::BIGINT AS n_positive,
        count_if(label = 0)::BIGINT AS n_negative,
        (sum(mean_rank * label) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
            + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mean_rank
        FROM {relation} WHERE score IS NOT NULL
    ) GROUP BY {group_by}"""


ALLOW_LIST_PREDICATE = """(
    feature_col NOT IN (SELECT allow_list FROM concept WHERE allow_list IS NOT NULL)
    OR EXISTS (FROM concept c WHERE c.allow_list = feature_col AND c.concept_id = feature_val)
)"""

STATUS_CTES = """
    statuses AS (
        SELECT person_id, max(status) FILTER (status IN (0, 1)) AS label
        FROM person LEFT JOIN goldstandard USING (person_id) GROUP BY person_id
    ),
    tested AS (FROM statuses WHERE label IS NOT NULL)"""

DEATHS_CTE = f"""
    deaths AS (
        SELECT p.person_id, (count(d.person_id) > 0)::INT AS label,
            max({year_expr("death_date")}) AS death_year
        FROM person p LEFT JOIN death d ON p.person_id = d.person_id GROUP BY p.person_id
    )"""

_DATED_CELLS = " UNION ".join(
    f"SELECT person_id, {year_expr(date_col)} AS event_year, '{concept_col}' AS feature_col,"
    f" {concept_col} AS feature_val FROM {table}"
    for table, (concept_col, date_col) in EVENT_COLUMNS.items()
    if table in DATED_TABLES
)
PERSON_YEAR_CTES = f"""
    dated AS (
        FROM ({_DATED_CELLS}) SEMI JOIN person USING (person_id)
        WHERE event_year IS NOT NULL AND feature_val IS NOT NULL
    ),
    person_years AS (SELECT DISTINCT person_id, event_year FROM dated),
    year_bags AS (
        FROM dated UNION ALL
        SELECT person_id, event_year, feature_col, feature_val
        FROM person_years JOIN ({cells(YEARLY_DEMOGRAPHICS)}) USING (person_id)
    )"""

USABLE_ROWS_CTE = """
    usable AS (
        SELECT row_id, folder, (class_file = 'death')::INT AS label, features FROM class_matrix
        WHERE class_file IN ('alive', 'death') AND len(features) = 48
            AND len([entry FOR entry IN features IF isfinite(entry)]) = 48
    )"""
