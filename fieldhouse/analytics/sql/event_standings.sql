SELECT event_key, team_key, e.name AS event_name, year, team_number, nickname, rank,
    matches_played, wins, losses, ties, dq, qual_average,
    count(*) OVER (PARTITION BY event_key) AS n_ranked
FROM rankings
JOIN comp_events e ON e.key = event_key
JOIN teams t ON t.key = team_key
