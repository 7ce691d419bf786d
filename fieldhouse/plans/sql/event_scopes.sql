WITH dated AS (
    SELECT *,
        timezone(coalesce(nullif(timezone, ''), 'UTC'), TIMESTAMPTZ '2024-03-10 03:00:00+00')::DATE
            AS local_date
    FROM comp_events
), scoped AS (
    SELECT *, local_date BETWEEN start_date - 1 AND end_date + 1 AS is_active FROM dated
)
SELECT key AS event_key, local_date, is_active,
    NOT is_active AS in_full,
    NOT is_active AND year = 2024 AS in_year,
    is_active AND year = 2024 AS in_live,
    row_number() OVER (ORDER BY start_date, key) AS start_order
FROM scoped
