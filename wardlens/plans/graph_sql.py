"""Brute-force DuckDB reference queries for the feature graph jobs."""

from wardlens.plans.common_sql import bags, dictionary
from wardlens.plans.features_sql import VISIT_FEATURE_BAGS


def _pair_counts_sql(join_key: str, count_col: str) -> str:
    return f"""
    SELECT a.feature_col AS col_a, a.feature_val AS val_a,
        b.feature_col AS col_b, b.feature_val AS val_b, count(*) AS {count_col}
    FROM bags a JOIN bags b USING ({join_key})
    WHERE (a.feature_col, a.feature_val) < (b.feature_col, b.feature_val) GROUP BY ALL"""


VISIT_FEATURE_COOCCURRENCE = f"""
WITH bags AS ({VISIT_FEATURE_BAGS}) {_pair_counts_sql("visit_occurrence_id", "n_visits")} HAVING n_visits > 20
"""

PERSON_FEATURE_ADJACENCY = f"""
WITH {bags()}, {dictionary("cells")},
    entries AS (SELECT person_id, feature_id FROM bags NATURAL JOIN dictionary)
SELECT a.feature_id AS source_id, b.feature_id AS target_id, count(*) AS n_persons
FROM entries a JOIN entries b USING (person_id)
WHERE a.feature_id <> b.feature_id GROUP BY ALL HAVING n_persons > 20
"""

FREQUENT_PAIRS = f"""
WITH {bags()} {_pair_counts_sql("person_id", "approx_persons")}
HAVING approx_persons * 20 >= (SELECT count(*) FROM person)
"""
