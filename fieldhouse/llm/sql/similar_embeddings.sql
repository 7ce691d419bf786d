WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_count(embedding) = len(embedding)
        AND list_bool_and([isfinite(one) FOR one IN embedding])
        AND list_bool_or([one <> 0 FOR one IN embedding])
),
links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT links.vec_id, reached.other FROM links JOIN reached ON reached.vec_id = links.other
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
