"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from wardlens.plans.bayes_sql import NAIVE_BAYES_SCORES
from wardlens.plans.common_sql import PERSON_YEAR_CTES
from wardlens.plans.features_sql import PERSON_FEATURE_BAGS
from wardlens.plans.risk_sql import EMPIRICAL_FEATURE_RISK

FEATURE_BAGS = PERSON_FEATURE_BAGS

FEATURE_RISK = EMPIRICAL_FEATURE_RISK

MEASUREMENT_YEARS = f"""
WITH {PERSON_YEAR_CTES}
SELECT person_id, event_year, list(feature_val ORDER BY feature_val) AS concept_ids
FROM dated WHERE feature_col = 'measurement_concept_id' GROUP BY ALL
"""

DIAGNOSIS_PREVALENCE = """
SELECT condition_concept_id AS concept_id, count(DISTINCT person_id) AS n_persons,
    n_persons > 100 AS qualifies
FROM condition_occurrence SEMI JOIN person USING (person_id)
WHERE condition_concept_id IS NOT NULL GROUP BY condition_concept_id
"""

UNTESTED_LOG_ODDS = f"""
SELECT person_id, log_odds FROM ({NAIVE_BAYES_SCORES})
WHERE person_id NOT IN (SELECT person_id FROM goldstandard WHERE status IN (0, 1))
"""
