SELECT p.event_key, alliance_name, team_key, pick_order, pick_order = 1 AS is_captain,
    alliance_order, status, level, e.name AS event_name, year, team_number, nickname
FROM alliance_teams p
JOIN alliances a ON a.event_key = p.event_key AND a.name = alliance_name
JOIN comp_events e ON e.key = p.event_key
JOIN teams t ON t.key = team_key
