WITH starts AS (
    SELECT event_key, timezone(coalesce(nullif(timezone, ''), 'UTC'), time)::DATE AS local_date,
        epoch(actual_time) AS started, epoch(actual_time) - epoch(time) AS delay
    FROM comp_matches JOIN comp_events e ON e.key = event_key
    WHERE time IS NOT NULL AND actual_time IS NOT NULL
), cycles AS (
    SELECT *,
        started - lag(started) OVER (PARTITION BY event_key, local_date ORDER BY started) AS gap
    FROM starts
)
SELECT event_key, local_date, count(*) AS n_matches, avg(delay) AS mean_delay,
    max(delay) AS max_delay, median(gap) AS median_cycle
FROM cycles
GROUP BY event_key, local_date
