WITH seen AS (
    SELECT endpoint, arg_max(etag, seq) AS last_seen
    FROM responses WHERE status = 200 AND etag <> '' GROUP BY endpoint
)
SELECT
    CASE WHEN regexp_full_match(endpoint, '/teams/[0-9]+') THEN 'teams'
        WHEN regexp_full_match(endpoint, '/events/[0-9]+') THEN 'events'
        WHEN regexp_full_match(endpoint, '/event/[^/]+/teams/keys') THEN 'event_teams'
        WHEN regexp_full_match(endpoint, '/event/[^/]+/(matches|rankings|alliances)')
            THEN split_part(endpoint, '/', 4)
        ELSE 'other' END AS feed,
    count(etag) AS n_stored,
    count(*) FILTER (etag = last_seen) AS n_current,
    count(*) FILTER (etag <> last_seen) AS n_behind,
    count(*) - count(etag) AS n_never_loaded
FROM etags FULL JOIN seen USING (endpoint)
GROUP BY ALL
