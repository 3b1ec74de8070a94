"""DuckDB reference queries for the feature jobs."""

from wardlens.plans.common_sql import (
    ALLOW_LIST_PREDICATE,
    CLINICAL_COLUMNS,
    MORTALITY_COLUMNS,
    VISIT_COLUMNS,
    STATUS_CTES,
    WIDE_COLUMNS,
    PERSON_YEAR_CTES,
    bags,
    cells,
    dictionary,
)

_ALLOW_LIST_COLUMNS = (
    *CLINICAL_COLUMNS,
    "person.race_concept_id",
    "visit_occurrence.visit_concept_id",
)
_ENCODED_COLUMNS = """
    (SELECT count(*) FROM dictionary)::INT AS width,
    coalesce(list(feature_id ORDER BY feature_id) FILTER (feature_id >= 0), []) AS feature_ids"""
_FEATURE_ID_JOINS = "LEFT JOIN bags USING (person_id) LEFT JOIN dictionary USING (feature_col, feature_val)"

FEATURE_DICTIONARY = f"WITH {bags()}, {dictionary('cells')} FROM dictionary"

PERSON_FEATURE_BAGS = f"WITH {bags()} FROM bags"

ALLOW_LISTED_FEATURE_BAGS = (
    f"WITH {bags(MORTALITY_COLUMNS)} FROM bags WHERE {ALLOW_LIST_PREDICATE}"
)

VISIT_FEATURE_BAGS = f"""
SELECT DISTINCT visit_occurrence_id, feature_col, feature_val
FROM ({cells(VISIT_COLUMNS, "visit_occurrence_id")})
SEMI JOIN visit_occurrence USING (visit_occurrence_id)
"""

PERSON_YEAR_FEATURE_BAGS = f"WITH {PERSON_YEAR_CTES} FROM year_bags"

SPARSE_FEATURE_MATRIX = f"""
WITH {bags(WIDE_COLUMNS)}, {dictionary("cells")}
SELECT person_id, {_ENCODED_COLUMNS} FROM person {_FEATURE_ID_JOINS} GROUP BY person_id
"""

LABELLED_FEATURE_MATRIX = f"""
WITH {bags()}, {STATUS_CTES}, {dictionary("cells")}
SELECT person_id, label, {_ENCODED_COLUMNS} FROM tested {_FEATURE_ID_JOINS} GROUP BY person_id, label
"""

PREVALENT_FEATURE_MATRIX = f"""
WITH {bags(MORTALITY_COLUMNS)},
    kept AS (
        SELECT feature_col, feature_val FROM bags GROUP BY ALL
        HAVING count(*) > 100 OR feature_col IN
            ('year_of_birth', 'gender_concept_id', 'ethnicity_concept_id', 'visit_type_concept_id')
    ),
    {dictionary("kept")}
SELECT person_id, {_ENCODED_COLUMNS}, (count(feature_val) - count(feature_id))::INT AS n_dropped
FROM person {_FEATURE_ID_JOINS} GROUP BY person_id
"""

FROZEN_DICTIONARY_ENCODING = f"""
WITH {bags()}, {STATUS_CTES}, {dictionary("bags JOIN tested USING (person_id)")}
SELECT person_id, {_ENCODED_COLUMNS}, (count(feature_val) - count(feature_id))::INT AS n_unknown
FROM statuses {_FEATURE_ID_JOINS} WHERE label IS NULL GROUP BY person_id
"""

CONCEPT_ALLOW_LISTS = f"""
WITH {bags(_ALLOW_LIST_COLUMNS)},
    common AS (
        SELECT table_name, feature_col, feature_val AS concept_id,
            count(DISTINCT person_id) AS n_persons
        FROM cells SEMI JOIN person USING (person_id) GROUP BY ALL HAVING n_persons > 100
    )
SELECT common.*, concept_name, vocabulary_id FROM common LEFT JOIN concept USING (concept_id)
"""

MERGED_TWIN_PROCEDURES = """
WITH named AS (
        SELECT *, regexp_replace(trim(lower(concept_name), ' '), ' +', ' ', 'g') AS name
        FROM concept WHERE domain_id = 'procedure' AND name <> ''
    ),
    twins AS (
        SELECT concept_id, min(concept_id) OVER (PARTITION BY name) AS smallest FROM named
        QUALIFY count(DISTINCT vocabulary_id) OVER (PARTITION BY name) > 1
    )
SELECT person_id, coalesce(smallest, procedure_concept_id) AS merged_concept_id,
    count(DISTINCT procedure_concept_id)::INT AS n_codes
FROM procedure_occurrence SEMI JOIN person USING (person_id)
LEFT JOIN twins ON concept_id = procedure_concept_id
WHERE procedure_concept_id IS NOT NULL GROUP BY ALL
"""

DEMOGRAPHIC_ONE_HOT = """
SELECT person_id, name AS input_name, number::DOUBLE AS input_value
FROM (UNPIVOT person ON year_of_birth, month_of_birth INTO NAME name VALUE number)
UNION ALL
SELECT id, name || '_' || category, 1
FROM (
    UNPIVOT (SELECT person_id AS id, COLUMNS(*)::VARCHAR FROM person)
    ON COLUMNS(
        * EXCLUDE (id, person_id, year_of_birth, month_of_birth, day_of_birth, time_of_birth)
    )
    INTO NAME name VALUE category
)
"""
