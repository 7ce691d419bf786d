WITH dated AS (
    SELECT *,
        timezone(coalesce(nullif(timezone, ''), 'UTC'), TIMESTAMPTZ '2024-03-10 03:00:00+00')::DATE
            AS local_date
    FROM comp_events
), scoped AS (
    SELECT *, local_date BETWEEN start_date - 1 AND end_date + 1 AS is_active FROM dated
)
SELECT year, count(*) AS n_events,
    count(*) FILTER (is_active) AS n_active,
    count(*) FILTER (NOT is_active) AS n_full,
    count(*) FILTER (NOT is_active AND year = 2024) AS n_year,
    count(*) FILTER (is_active AND year = 2024) AS n_live
FROM scoped
GROUP BY year
