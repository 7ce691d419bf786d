SELECT year, alliance_order, count(*) AS n_alliances,
    count(*) FILTER (level = 'f') AS n_finalists,
    count(*) FILTER (status = 'won') AS n_titles,
    count(backup_in) AS n_backups,
    count(*) FILTER (status = 'won') / count(*) AS title_rate,
    avg(wins) AS mean_wins
FROM alliances JOIN comp_events e ON e.key = event_key
WHERE alliance_order IS NOT NULL
    AND event_key IN (SELECT event_key FROM alliances WHERE status = 'won')
GROUP BY year, alliance_order
