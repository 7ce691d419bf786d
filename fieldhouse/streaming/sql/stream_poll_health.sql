SELECT
    CASE WHEN regexp_full_match(endpoint, '/teams/[0-9]+') THEN 'teams'
        WHEN regexp_full_match(endpoint, '/events/[0-9]+') THEN 'events'
        WHEN regexp_full_match(endpoint, '/event/[^/]+/teams/keys') THEN 'event_teams'
        WHEN regexp_full_match(endpoint, '/event/[^/]+/(matches|rankings|alliances)')
            THEN split_part(endpoint, '/', 4)
        ELSE 'other' END AS feed,
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_polls,
    count(*) FILTER (status = 200) AS n_data,
    count(*) FILTER (status = 304) AS n_unchanged,
    count(*) FILTER (status IS NULL OR status NOT IN (200, 304)) AS n_failed,
    coalesce(sum(length(body)) FILTER (status = 200), 0)::BIGINT AS body_chars
FROM (SELECT DISTINCT * FROM responses)
GROUP BY ALL
