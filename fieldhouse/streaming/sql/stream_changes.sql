WITH chained AS (
    SELECT *, last_value(nullif(etag, '') IGNORE NULLS) OVER (
        PARTITION BY endpoint ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS logged_etag
    FROM (SELECT DISTINCT seq, endpoint, fetched_at, etag FROM responses WHERE status = 200)
)
SELECT seq, endpoint, etag, logged_etag AS previous_etag
FROM chained
WHERE coalesce(etag, '') = '' OR etag IS DISTINCT FROM logged_etag
