SELECT event_key, team_key, e.name AS event_name, year, start_date, team_number, nickname,
    t.country AS team_country,
    count(*) OVER (PARTITION BY event_key) AS roster_size,
    row_number() OVER (PARTITION BY team_key ORDER BY start_date, event_key) AS visit_order
FROM event_teams
JOIN comp_events e ON e.key = event_key
JOIN teams t ON t.key = team_key
