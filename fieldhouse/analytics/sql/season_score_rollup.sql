WITH played AS (
    SELECT m.*, red.score AS red_score, blue.score AS blue_score
    FROM comp_matches m
    JOIN match_alliances red ON red.match_key = m.key AND red.alliance_color = 'red'
    JOIN match_alliances blue ON blue.match_key = m.key AND blue.alliance_color = 'blue'
    WHERE red.score >= 0 AND blue.score >= 0
)
SELECT (3 - bit_count(grouping(year, district_key, event_key)))::INT AS depth,
    year, district_key, event_key,
    count(*) AS n_matches,
    avg((red_score + blue_score) / 2) AS mean_score,
    max(greatest(red_score, blue_score)) AS top_score,
    avg(abs(red_score - blue_score)) AS mean_margin,
    count(*) FILTER (winning_alliance = 'red') AS red_wins
FROM played JOIN comp_events e ON e.key = event_key
GROUP BY ROLLUP (year, district_key, event_key)
HAVING count(*) > 0
