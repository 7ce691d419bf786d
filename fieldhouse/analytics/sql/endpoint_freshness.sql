WITH clock AS (
    SELECT TIMESTAMPTZ '2024-03-10 03:00:00+00' AS run_time
), live AS (
    SELECT key AS event_key, feed, '/event/' || key || path AS endpoint, run_time
    FROM comp_events, clock, (
        VALUES ('event_teams', '/teams/keys'), ('matches', '/matches'),
            ('rankings', '/rankings'), ('alliances', '/alliances')
    ) AS feeds (feed, path)
    WHERE year = 2024 AND timezone(coalesce(nullif(timezone, ''), 'UTC'), run_time)::DATE
        BETWEEN start_date - 1 AND end_date + 1
), polled AS (
    SELECT live.endpoint, event_key, feed, run_time,
        max(fetched_at) AS last_polled_at,
        max(fetched_at) FILTER (status IN (200, 304)) AS last_answered_at
    FROM live LEFT JOIN responses ON responses.endpoint = live.endpoint AND fetched_at <= run_time
    GROUP BY ALL
)
SELECT endpoint, event_key, feed, last_polled_at, last_answered_at,
    (epoch(run_time) - epoch(last_answered_at))::BIGINT AS age_seconds,
    coalesce(epoch(run_time) - epoch(last_answered_at) > 840, true) AS is_overdue
FROM polled
