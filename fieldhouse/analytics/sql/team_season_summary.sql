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
), seasons AS (
    SELECT key AS event_key, year FROM comp_events
), rostered AS (
    SELECT year, team_key, count(*) AS n_events
    FROM event_teams JOIN seasons USING (event_key) GROUP BY ALL
), records AS (
    SELECT year, team_key, count(*) AS n_played, count(*) FILTER (result = 'win') AS n_won
    FROM games JOIN seasons USING (event_key) GROUP BY ALL
), ranked AS (
    SELECT year, team_key, min(rank) AS best_rank
    FROM rankings JOIN seasons USING (event_key) GROUP BY ALL
), picked AS (
    SELECT year, team_key, count(DISTINCT p.event_key) AS picks,
        count(DISTINCT p.event_key) FILTER (status = 'won') AS titles
    FROM alliance_teams p
    JOIN seasons USING (event_key)
    JOIN alliances a ON a.event_key = p.event_key AND a.name = alliance_name
    GROUP BY ALL
)
SELECT year, team_key, n_events, coalesce(n_played, 0) AS played, coalesce(n_won, 0) AS wins,
    n_won / n_played AS win_rate, best_rank,
    coalesce(picks, 0) AS n_picked, coalesce(titles, 0) AS n_titles
FROM rostered
LEFT JOIN records USING (year, team_key)
LEFT JOIN ranked USING (year, team_key)
LEFT JOIN picked USING (year, team_key)
