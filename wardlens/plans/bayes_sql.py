"""DuckDB reference queries for the naive Bayes jobs."""

from wardlens.operators.features import DATED_COLUMNS, YEARLY_DEMOGRAPHICS
from wardlens.plans.common_sql import DEATHS_CTE, STATUS_CTES, PERSON_YEAR_CTES, bags
from wardlens.sources.catalogue import EVENT_TABLES


def _naive_bayes_ctes(labels_table: str, features_table: str, join_keys: str) -> str:
    return f"""
    sizes AS (
        SELECT count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives
        FROM {labels_table}
    ),
    parameters AS (
        SELECT feature_col, feature_val,
            (sum(label) + 1) / (SELECT positives + 2 FROM sizes) AS p_positive,
            (sum(1 - label) + 1) / (SELECT negatives + 2 FROM sizes) AS p_negative,
            (SELECT positives / (positives + negatives) FROM sizes) AS prior
        FROM {features_table} JOIN {labels_table} USING ({join_keys}) WHERE label IS NOT NULL
        GROUP BY feature_col, feature_val
    ),
    scored AS (
        SELECT {join_keys},
            (SELECT ln(nullif(positives, 0) / nullif(negatives, 0)) FROM sizes)
            + (SELECT coalesce(fsum(ln((1 - p_positive) / (1 - p_negative))), 0) FROM parameters)
            + coalesce(fsum(ln(p_positive / (1 - p_positive) * (1 - p_negative) / p_negative)), 0)
                AS log_odds
        FROM {labels_table} LEFT JOIN {features_table} USING ({join_keys})
        LEFT JOIN parameters USING (feature_col, feature_val) GROUP BY {join_keys}
    )"""


_STATUS_MODEL_CTES = f"WITH {bags()}, {STATUS_CTES}, {_naive_bayes_ctes('statuses', 'bags', 'person_id')}"
_SCORE_EXPR = (
    "CASE WHEN log_odds >= ln(1e-300) THEN 1 / (1 + exp(-log_odds)) ELSE 0 END AS score"
)

NAIVE_BAYES_MODEL = f"{_STATUS_MODEL_CTES} FROM parameters"

NAIVE_BAYES_SCORES = f"{_STATUS_MODEL_CTES} SELECT *, {_SCORE_EXPR} FROM scored"

YEARLY_NAIVE_BAYES_RISK = f"""
WITH {PERSON_YEAR_CTES}, {DEATHS_CTE},
    labelled AS (
        SELECT person_id, event_year,
            coalesce(death_year - event_year IN (0, 1), false)::INT AS label
        FROM person_years JOIN deaths USING (person_id)
    ),
    {_naive_bayes_ctes("labelled", "year_bags", "person_id, event_year")},
    marked AS (
        SELECT person_id, {_SCORE_EXPR},
            event_year >= max(event_year) OVER (PARTITION BY person_id) - 1 AS recent
        FROM scored
    )
SELECT person_id, count(score)::INT AS n_years,
    round(greatest(0, max(score) FILTER (recent) - coalesce(max(score) FILTER (NOT recent), 0)), 6)
        AS risk
FROM person LEFT JOIN marked USING (person_id) GROUP BY person_id
"""


def _quarter_expr(date_col: str) -> str:
    trimmed = f"ltrim({date_col}, ' ')"
    month_pattern = "(0[1-9]|1[0-2])"
    return f"""CASE
        WHEN regexp_matches({trimmed}, '^[0-9]{{4}}-{month_pattern}-[0-9]{{2}}')
            THEN 4 * {trimmed}[1:4]::INT + ({trimmed}[6:7]::INT - 1) // 3
        WHEN regexp_matches({trimmed}, '^{month_pattern}/[0-9]{{2}}/[0-9]{{4}}')
            THEN 4 * {trimmed}[7:10]::INT + ({trimmed}[1:2]::INT - 1) // 3
    END"""


_QUARTERLY_CELLS = " UNION ".join(
    f"""SELECT person_id, {_quarter_expr(EVENT_TABLES[table].date)} AS period,
        '{column}' AS feature_col, {column} AS feature_val FROM {table}"""
    for table, (column,) in DATED_COLUMNS.items()
)

FIRST_DEVICE_USE_RISK = f"""
WITH dated AS (
        FROM ({_QUARTERLY_CELLS}) SEMI JOIN person USING (person_id)
        WHERE period IS NOT NULL AND feature_val IS NOT NULL
    ),
    outcomes AS (
        SELECT person_id, min({_quarter_expr("drug_exposure_start_date")}) AS outcome_period
        FROM person LEFT JOIN device_exposure USING (person_id) GROUP BY person_id
    ),
    labelled AS (
        SELECT DISTINCT person_id, period, coalesce(period = outcome_period, false)::INT AS label
        FROM dated JOIN outcomes USING (person_id)
    ),
    period_bags AS (
        FROM dated UNION ALL
        FROM (
            SELECT person_id, period, unnest({list(YEARLY_DEMOGRAPHICS)}),
                unnest([{", ".join(YEARLY_DEMOGRAPHICS)}]) AS value
            FROM labelled JOIN person USING (person_id)
        ) WHERE value IS NOT NULL
    ),
    {_naive_bayes_ctes("labelled", "period_bags", "person_id, period")},
    marked AS (
        SELECT person_id, {_SCORE_EXPR}, period = max(period) OVER (PARTITION BY person_id) AS recent
        FROM scored
    )
SELECT person_id, outcome_period, count(score)::INT AS n_periods,
    round(greatest(0, max(score) FILTER (recent) - coalesce(max(score) FILTER (NOT recent), 0)), 6)
        AS risk
FROM outcomes LEFT JOIN marked USING (person_id) GROUP BY person_id, outcome_period
"""
