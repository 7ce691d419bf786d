WITH sides AS (
    SELECT
        match_key, alliance_color, event_key, comp_level, set_number, winning_alliance, score,
        count(*) FILTER (score >= 0) OVER (PARTITION BY match_key) = 2 AS played
    FROM match_alliances JOIN comp_matches ON key = match_key
    WHERE comp_level IN ('ef', 'qf', 'sf', 'f') AND alliance_color IN ('red', 'blue')
),
members AS (
    SELECT event_key, alliance_name, team_key FROM alliance_teams
    UNION
    SELECT event_key, name, backup_in FROM alliances
),
best AS (
    SELECT sides.match_key, sides.alliance_color, alliance_name
    FROM sides
    JOIN match_alliance_teams seats USING (match_key, alliance_color)
    JOIN members ON members.event_key = sides.event_key AND members.team_key = seats.team_key
    GROUP BY sides.match_key, sides.alliance_color, alliance_name
    QUALIFY rank() OVER (
        PARTITION BY sides.match_key, sides.alliance_color ORDER BY count(*) DESC) = 1
),
assigned AS (FROM best QUALIFY count(*) OVER (PARTITION BY match_key, alliance_color) = 1),
entrants AS (
    SELECT
        event_key, comp_level, set_number, alliance_name,
        count(*) AS n_sides,
        count(*) FILTER (played AND winning_alliance = alliance_color) AS wins,
        count(*) FILTER (played AND winning_alliance IN ('red', 'blue')) - wins AS losses,
        count(*) FILTER (played) - wins - losses AS ties,
        coalesce(sum(score) FILTER (played), 0)::BIGINT AS points
    FROM sides LEFT JOIN assigned USING (match_key, alliance_color)
    GROUP BY event_key, comp_level, set_number, alliance_name
)
SELECT
    *,
    CASE WHEN count(*) OVER rivals = 1 THEN max(alliance_name) OVER rivals END AS opponent,
    CASE WHEN alliance_name IS NOT NULL THEN lead(comp_level) OVER onwards END AS next_level,
    CASE WHEN alliance_name IS NOT NULL THEN lead(set_number) OVER onwards END AS next_set
FROM entrants
WINDOW
    rivals AS (
        PARTITION BY event_key, comp_level, set_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
    onwards AS (
        PARTITION BY event_key, alliance_name
        ORDER BY list_position(['ef', 'qf', 'sf', 'f'], comp_level), set_number)
