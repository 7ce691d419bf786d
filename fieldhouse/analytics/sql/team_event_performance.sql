WITH played AS (
    SELECT m.*, red.score AS red_score, blue.score AS blue_score
    FROM comp_matches m
    JOIN match_alliances red ON red.match_key = m.key AND red.alliance_color = 'red'
    JOIN match_alliances blue ON blue.match_key = m.key AND blue.alliance_color = 'blue'
    WHERE red.score >= 0 AND blue.score >= 0
), games AS (
    SELECT p.*, t.team_key, t.alliance_color, t.is_surrogate,
        if(t.alliance_color = 'red', red_score, blue_score) AS score,
        if(t.alliance_color = 'red', blue_score, red_score) AS other_score,
        CASE WHEN winning_alliance = t.alliance_color THEN 'win'
            WHEN winning_alliance IN ('red', 'blue') THEN 'loss' ELSE 'tie' END AS result
    FROM played p
    JOIN match_alliance_teams t ON t.match_key = p.key AND t.alliance_color IN ('red', 'blue')
)
SELECT event_key, team_key, count(*) AS played,
    count(*) FILTER (result = 'win') AS wins,
    count(*) FILTER (result = 'loss') AS losses,
    count(*) FILTER (result = 'tie') AS ties,
    sum(score)::BIGINT AS points_for,
    sum(other_score)::BIGINT AS points_against,
    avg(score) AS mean_points
FROM games
GROUP BY event_key, team_key
