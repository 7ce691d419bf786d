SELECT m.event_key, own.team_key,
    count(*) FILTER (met.alliance_color = own.alliance_color) AS n_partners,
    count(*) FILTER (met.alliance_color <> own.alliance_color) AS n_opponents,
    avg(rank) FILTER (met.alliance_color = own.alliance_color) AS mean_partner_rank,
    avg(rank) FILTER (met.alliance_color <> own.alliance_color) AS mean_opponent_rank
FROM comp_matches m
JOIN match_alliance_teams own ON own.match_key = m.key AND NOT own.is_surrogate
LEFT JOIN match_alliance_teams met ON met.match_key = m.key AND met.team_key <> own.team_key
LEFT JOIN rankings r ON r.event_key = m.event_key AND r.team_key = met.team_key
WHERE comp_level = 'qm'
GROUP BY m.event_key, own.team_key
