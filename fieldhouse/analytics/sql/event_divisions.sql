WITH linked AS (
    SELECT e.*, coalesce(
        (SELECT list(c.key ORDER BY c.key) FROM comp_events c WHERE c.parent_event_key = e.key), []
    ) AS children
    FROM comp_events e
)
SELECT e.key AS event_key, e.parent_event_key, p.name AS parent_name,
    len(children) AS n_divisions,
    coalesce(array_to_string(children, ','), '') AS divisions,
    children = list_sort(list_distinct(coalesce(e.division_keys, []))) AS list_agrees
FROM linked e LEFT JOIN comp_events p ON p.key = e.parent_event_key
