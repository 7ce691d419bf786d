SELECT match_key, alliance_color, team_key, a.event_key, is_surrogate, is_dq, score, comp_level,
    actual_time, winning_alliance, e.name AS event_name, year, team_number, nickname
FROM match_alliance_teams a
JOIN match_alliances USING (match_key, alliance_color)
JOIN comp_matches m ON m.key = match_key
JOIN comp_events e ON e.key = a.event_key
JOIN teams t ON t.key = team_key
