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
), numbered AS (
    SELECT team_key, g.key AS match_key, alliance_color, score, result, row_number() OVER (
        PARTITION BY team_key
        ORDER BY start_date, event_key,
            coalesce(list_position(['qm', 'ef', 'qf', 'sf', 'f'], comp_level), 6),
            set_number, match_number, g.key, alliance_color
    ) AS game_number
    FROM games g JOIN comp_events e ON e.key = event_key
)
SELECT team_key, match_key, alliance_color, game_number, score,
    avg(score) OVER (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS prior_mean,
    game_number - max(if(result = 'win', 0, game_number)) OVER career AS win_streak
FROM numbered
WINDOW career AS (PARTITION BY team_key ORDER BY game_number)
