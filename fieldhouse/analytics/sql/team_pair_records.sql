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
), meetings AS (
    SELECT a.team_key AS team_a, b.team_key AS team_b, a.result = 'win' AS a_won,
        b.result = 'win' AS b_won, a.alliance_color = b.alliance_color AS together
    FROM games a JOIN games b ON a.key = b.key AND a.team_key < b.team_key
)
SELECT team_a, team_b,
    count(*) FILTER (together) AS n_together,
    count(*) FILTER (together AND a_won) AS wins_together,
    count(*) FILTER (NOT together) AS n_opposed,
    count(*) FILTER (NOT together AND a_won) AS a_wins,
    count(*) FILTER (NOT together AND b_won) AS b_wins
FROM meetings
GROUP BY team_a, team_b
