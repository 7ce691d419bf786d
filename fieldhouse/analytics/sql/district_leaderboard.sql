WITH totals AS (
    SELECT district_key, team_key, display_name AS district_name, count(*) AS n_events,
        sum(coalesce(wins, 0))::BIGINT AS wins, min(rank) AS best_rank
    FROM rankings
    JOIN comp_events e ON e.key = event_key
    JOIN event_districts d ON d.key = district_key
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY district_key ORDER BY wins DESC, best_rank))::INT AS place
FROM totals
QUALIFY place <= 10
