SELECT m.key AS match_key, event_key, e.name AS event_name, year, comp_level, set_number,
    match_number, actual_time, winning_alliance, red.score AS red_score, blue.score AS blue_score,
    coalesce(red.score >= 0 AND blue.score >= 0, false) AS is_played
FROM comp_matches m
JOIN comp_events e ON e.key = event_key
LEFT JOIN match_alliances red ON red.match_key = m.key AND red.alliance_color = 'red'
LEFT JOIN match_alliances blue ON blue.match_key = m.key AND blue.alliance_color = 'blue'
