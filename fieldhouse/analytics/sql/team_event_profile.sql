WITH seats AS (
    SELECT event_key, team_key, count(*) AS n,
        count(*) FILTER (is_surrogate) AS surrogate, count(*) FILTER (is_dq) AS disqualified
    FROM match_alliance_teams GROUP BY ALL
), picks AS (
    SELECT *, count(*) OVER (PARTITION BY event_key, team_key) AS n
    FROM alliance_teams
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_key, team_key ORDER BY pick_order, alliance_name)
)
SELECT event_key, team_key, coalesce(seats.n, 0) AS n_appearances,
    coalesce(surrogate, 0) AS n_surrogate, coalesce(disqualified, 0) AS n_dq,
    coalesce(picks.n, 0) AS n_picks, alliance_name, pick_order, rank, matches_played
FROM event_teams
LEFT JOIN seats USING (event_key, team_key)
LEFT JOIN picks USING (event_key, team_key)
LEFT JOIN rankings USING (event_key, team_key)
