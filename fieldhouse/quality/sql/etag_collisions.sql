SELECT endpoint, etag,
    count(DISTINCT body) AS n_bodies,
    min(seq) AS first_seq,
    max(seq) AS last_seq
FROM responses
WHERE status = 200 AND etag <> '' AND body IS NOT NULL
GROUP BY endpoint, etag
HAVING count(DISTINCT body) > 1
