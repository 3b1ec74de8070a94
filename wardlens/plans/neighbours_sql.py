"""Brute-force DuckDB reference queries for the nearest-neighbour jobs."""

from wardlens.plans.common_sql import STATUS_CTES, USABLE_ROWS_CTE, auc, bags

_RANKED_CTES = f"""
    {USABLE_ROWS_CTE},
    directed AS (
        SELECT * REPLACE (features::DOUBLE[] AS features) FROM usable
        WHERE len([entry FOR entry IN features IF entry <> 0]) > 0
    ),
    ranked AS (
        SELECT q.row_id, b.row_id AS neighbour_id, b.label AS vote,
            list_cosine_similarity(q.features, b.features) AS similarity,
            row_number() OVER (
                PARTITION BY q.row_id ORDER BY round(similarity, 9) DESC, b.row_id
            )::INT AS neighbour_rank
        FROM directed q JOIN directed b ON q.folder = 'test' AND b.folder = 'train'
    )"""

_VOTES_CTES = f"""
    {_RANKED_CTES},
    votes AS (
        SELECT q.row_id, k, label, avg(vote) AS score
        FROM (SELECT *, unnest([3, 5, 7]) AS k FROM directed WHERE folder = 'test') q
        LEFT JOIN ranked r ON q.row_id = r.row_id AND neighbour_rank <= k GROUP BY ALL
    )"""

COSINE_NEIGHBOURS = f"""
WITH {_RANKED_CTES}
SELECT row_id, neighbour_rank, neighbour_id, similarity FROM ranked WHERE neighbour_rank <= 20
"""

METRIC_NEIGHBOURS = f"""
WITH {USABLE_ROWS_CTE},
    pairs AS (
        SELECT unnest(['euclidean', 'manhattan']) AS metric, q.row_id, b.row_id AS neighbour_id,
            b.label AS neighbour_label,
            [abs(q.features[i]::DOUBLE - b.features[i]::DOUBLE) FOR i IN range(1, 49)] AS gaps
        FROM usable q JOIN usable b ON q.folder = 'test' AND b.folder = 'train'
    ),
    measured AS (
        SELECT *, if(metric = 'manhattan', list_sum(gaps), sqrt(list_dot_product(gaps, gaps)))
            AS distance
        FROM pairs
    )
SELECT metric, row_id,
    row_number() OVER (PARTITION BY metric, row_id ORDER BY round(distance, 9), neighbour_id)::INT
        AS neighbour_rank,
    neighbour_id, neighbour_label, distance
FROM measured QUALIFY neighbour_rank <= 20
"""

NEIGHBOUR_LABEL_VOTE = f"WITH {_VOTES_CTES} FROM votes"

NEIGHBOUR_COUNT_SELECTION = f"""
WITH {_VOTES_CTES}
SELECT k, (SELECT count(*) FROM directed WHERE folder = 'test') AS n_test, auc,
    auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC NULLS LAST, k DESC) = 1 AS selected
FROM (VALUES (3), (5), (7)) sizes(k) LEFT JOIN ({auc("votes", "k")}) USING (k)
"""

SIMILAR_LABELLED_PERSONS = f"""
WITH {bags()}, {STATUS_CTES},
    sized AS (
        SELECT *, count(*) OVER (PARTITION BY person_id) AS size
        FROM bags JOIN statuses USING (person_id)
    ),
    pairs AS (
        SELECT q.person_id, b.person_id AS neighbour_id, b.label AS neighbour_label,
            count(*) / sqrt(max(q.size * b.size)) AS similarity
        FROM sized q JOIN sized b USING (feature_col, feature_val)
        WHERE q.label IS NULL AND b.label IS NOT NULL GROUP BY ALL
    )
SELECT person_id,
    row_number() OVER (PARTITION BY person_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT
        AS neighbour_rank,
    neighbour_id, neighbour_label, similarity
FROM pairs QUALIFY neighbour_rank <= 7
"""
