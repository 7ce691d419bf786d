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
), counted AS (
    SELECT r.event_key, r.team_key, wins, losses, ties,
        count(*) FILTER (result = 'win') AS counted_wins,
        count(*) FILTER (result = 'loss') AS counted_losses,
        count(*) FILTER (result = 'tie') AS counted_ties
    FROM rankings r
    LEFT JOIN games g ON g.event_key = r.event_key AND g.team_key = r.team_key
        AND comp_level = 'qm' AND NOT is_surrogate
    GROUP BY ALL
)
SELECT *,
    CASE WHEN wins IS NULL OR losses IS NULL OR ties IS NULL THEN 'no_record'
        WHEN wins = counted_wins AND losses = counted_losses AND ties = counted_ties THEN 'agrees'
        ELSE 'differs' END AS verdict
FROM counted
