WITH polls AS (
    SELECT DISTINCT endpoint, seq, fetched_at, status,
        coalesce(status NOT IN (200, 304), true) AS failed
    FROM responses
), runs AS (
    SELECT *, sum(if(failed, 0, 1)) OVER in_order AS successes,
        lead(fetched_at) OVER in_order AS next_at
    FROM polls
    WINDOW in_order AS (PARTITION BY endpoint ORDER BY seq)
)
SELECT endpoint, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_failures,
    count(*) - count(status) AS n_timeouts,
    first(fetched_at ORDER BY seq) AS started_at,
    last(next_at ORDER BY seq) AS recovered_at
FROM runs
WHERE failed
GROUP BY endpoint, successes
HAVING count(*) >= 3
