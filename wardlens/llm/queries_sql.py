"""DuckDB reference queries that compute the expected results of the corpus jobs for tests."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       doc_id = keep_id AS kept,
       sha256(text) AS text_sha256
FROM normalised
"""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x != 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reachable AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reachable r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reachable GROUP BY vec_id
"""
