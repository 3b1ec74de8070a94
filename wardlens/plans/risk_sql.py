"""DuckDB reference queries for the risk jobs, with exact AUCs for the approximate job."""

from wardlens.plans.common_sql import (
    ALLOW_LIST_PREDICATE,
    CLINICAL_COLUMNS,
    DEATHS_CTE,
    STATUS_CTES,
    USABLE_ROWS_CTE,
    PERSON_YEAR_CTES,
    auc,
    bags,
)


def _feature_risk_sql(labelled_bags: str, count_col: str = "n_persons") -> str:
    return f"""
    SELECT feature_col, feature_val, count(*) AS {count_col}, sum(label)::BIGINT AS n_positive,
        CASE WHEN {count_col} > 20 THEN n_positive / {count_col} ELSE 0 END AS risk
    FROM {labelled_bags} GROUP BY feature_col, feature_val"""


def _person_risk_sql(persons_table: str, labels_table: str) -> str:
    return f"""
    SELECT person_id, label, count(feature_val)::INT AS n_features,
        avg(coalesce(risk, 0)) AS mean_risk, max(coalesce(risk, 0)) AS max_risk
    FROM {persons_table} LEFT JOIN bags USING (person_id)
    LEFT JOIN ({_feature_risk_sql(f"bags JOIN {labels_table} USING (person_id)")}) USING (feature_col, feature_val)
    GROUP BY person_id, label"""


EMPIRICAL_FEATURE_RISK = f"WITH {bags()}, {STATUS_CTES} {_feature_risk_sql('bags JOIN tested USING (person_id)')}"

YEARLY_FEATURE_RISK = f"""
WITH {PERSON_YEAR_CTES}, {DEATHS_CTE},
    labelled AS (
        SELECT feature_col, feature_val, coalesce(event_year = death_year, false)::INT AS label
        FROM year_bags JOIN deaths USING (person_id)
    )
{_feature_risk_sql("labelled", "n_records")}
"""

PERSON_MEAN_RISK = (
    f"WITH {bags()}, {STATUS_CTES} {_person_risk_sql('statuses', 'tested')}"
)

TOP_MORTALITY_CONCEPTS = f"""
WITH {bags(CLINICAL_COLUMNS)}, {DEATHS_CTE}, risks AS ({_feature_risk_sql("bags JOIN deaths USING (person_id)")})
SELECT feature_col,
    row_number() OVER (PARTITION BY feature_col ORDER BY risk DESC, n_persons DESC, concept_id)::INT
        AS risk_rank,
    concept_id, concept_name, n_persons, n_positive AS n_deaths, risk
FROM risks JOIN concept ON concept_id = feature_val
WHERE n_persons > 20 AND {ALLOW_LIST_PREDICATE} QUALIFY risk_rank <= 20
"""

RISK_SCORE_AUC = f"""
WITH {bags()}, {STATUS_CTES}, {DEATHS_CTE},
    scored AS (
        SELECT 'status' AS outcome, label, max_risk AS score
        FROM ({_person_risk_sql("tested", "tested")})
        UNION ALL SELECT 'death', label, max_risk FROM ({_person_risk_sql("deaths", "deaths")})
    )
SELECT outcome, coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative, auc
FROM (VALUES ('status'), ('death')) outcomes(outcome)
LEFT JOIN ({auc("scored", "outcome")}) USING (outcome)
"""

MATRIX_COLUMN_AUC = f"""
WITH {USABLE_ROWS_CTE},
    scored AS (
        SELECT label, unnest(range(48)) AS column_index, unnest(features) AS score
        FROM usable WHERE folder = 'train'
    )
SELECT column_index::INT AS column_index, coalesce(n_positive, 0) AS n_positive,
    coalesce(n_negative, 0) AS n_negative, auc
FROM range(48) indexes(column_index)
LEFT JOIN ({auc("scored", "column_index")}) USING (column_index)
"""

EXACT_MEASUREMENT_AUC = f"""
WITH {DEATHS_CTE},
    scored AS (
        SELECT measurement_concept_id AS concept_id, person_id, label, max(value_as_number) AS score
        FROM measurement JOIN deaths USING (person_id)
        WHERE measurement_concept_id IS NOT NULL AND isfinite(value_as_number) GROUP BY ALL
    )
FROM ({auc("scored", "concept_id")}) WHERE auc IS NOT NULL
"""
