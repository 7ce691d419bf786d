SELECT event_key, a.name AS alliance_name, status,
    backup_in, called.team_number AS in_number, called.nickname AS in_nickname,
    backup_out, replaced.team_number AS out_number, replaced.nickname AS out_nickname
FROM alliances a
LEFT JOIN teams called ON called.key = backup_in
LEFT JOIN teams replaced ON replaced.key = backup_out
