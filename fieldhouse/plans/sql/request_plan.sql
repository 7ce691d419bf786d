WITH dated AS (
    SELECT *,
        timezone(coalesce(nullif(timezone, ''), 'UTC'), TIMESTAMPTZ '2024-03-10 03:00:00+00')::DATE
            AS local_date
    FROM comp_events
), scoped AS (
    SELECT *, local_date BETWEEN start_date - 1 AND end_date + 1 AS is_active FROM dated
), covered AS (
    SELECT 'full' AS sync_type, key, start_date FROM scoped WHERE NOT is_active
    UNION ALL SELECT 'year', key, start_date FROM scoped WHERE NOT is_active AND year = 2024
    UNION ALL SELECT 'live', key, start_date FROM scoped WHERE is_active AND year = 2024
), detail_feeds (feed, tail) AS (
    VALUES ('event_teams', '/teams/keys'), ('matches', '/matches'),
        ('rankings', '/rankings'), ('alliances', '/alliances')
), planned AS (
    SELECT sync_type, '/event/' || key || tail AS endpoint, feed,
        row_number() OVER (PARTITION BY sync_type, feed ORDER BY start_date, key) AS request_order
    FROM covered, detail_feeds
    UNION ALL
    SELECT unnest(['full', 'year']), '/teams/' || page, 'teams', page + 1 FROM range(50) p (page)
    UNION ALL
    SELECT 'full', '/events/' || season, 'events', row_number() OVER (ORDER BY season)
    FROM range(1992, 2025) s (season) WHERE season <> 2021
    UNION ALL
    SELECT 'year', '/events/2024', 'events', 1
)
SELECT sync_type, endpoint, feed, etag, request_order
FROM planned LEFT JOIN etags USING (endpoint)
