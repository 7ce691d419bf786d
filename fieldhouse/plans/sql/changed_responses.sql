WITH chained AS (
    SELECT *, last_value(nullif(etag, '') IGNORE NULLS) OVER (
        PARTITION BY endpoint ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS logged_etag
    FROM (SELECT DISTINCT seq, endpoint, fetched_at, etag FROM responses WHERE status = 200)
)
SELECT seq, endpoint, fetched_at, c.etag, coalesce(logged_etag, s.etag) AS previous_etag
FROM chained c LEFT JOIN etags s USING (endpoint)
WHERE coalesce(c.etag, '') = '' OR c.etag IS DISTINCT FROM coalesce(logged_etag, s.etag)
