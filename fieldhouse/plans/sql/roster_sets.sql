WITH dated AS (
    SELECT *,
        timezone(coalesce(nullif(timezone, ''), 'UTC'), TIMESTAMPTZ '2024-03-10 03:00:00+00')::DATE
            AS local_date
    FROM comp_events
), scoped AS (
    SELECT *, local_date BETWEEN start_date - 1 AND end_date + 1 AS is_active FROM dated
)
SELECT event_key, count(*) AS n_teams, string_agg(team_key, ',' ORDER BY team_key) AS team_keys
FROM event_teams JOIN scoped ON key = event_key
WHERE NOT is_active
GROUP BY event_key
