"""DuckDB reference queries for the label jobs."""

from wardlens.plans.common_sql import DEATHS_CTE, STATUS_CTES, PERSON_YEAR_CTES

STATUS_LABELS = """
SELECT p.person_id, max(status) FILTER (status IN (0, 1)) AS label, count(g.person_id) AS n_results,
    count(DISTINCT status) FILTER (status IN (0, 1)) = 2 AS conflicting
FROM person p LEFT JOIN goldstandard g ON p.person_id = g.person_id GROUP BY p.person_id
"""

DEATH_LABELS = f"WITH {DEATHS_CTE} FROM deaths"

LAGGED_DEATH_LABELS = f"""
WITH {PERSON_YEAR_CTES}, {DEATHS_CTE},
    listed AS (
        SELECT *, unnest([[0], [1], [0, 1]]) AS lag_list
        FROM person_years JOIN deaths USING (person_id)
    )
SELECT person_id, event_year, array_to_string(lag_list, ',') AS lags,
    coalesce(list_contains(lag_list, death_year - event_year), false)::INT AS label
FROM listed
"""

BALANCED_CLASS_WEIGHTS = f"""
WITH {STATUS_CTES}
SELECT *, max(class_size) OVER () / class_size AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY label) AS class_size FROM tested)
"""
