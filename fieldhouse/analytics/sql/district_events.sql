SELECT e.key AS event_key, name AS event_name, e.year, district_key, abbreviation,
    display_name AS district_name,
    if(district_key IS NULL, NULL, count(*) OVER (PARTITION BY district_key)) AS n_district_events,
    if(district_key IS NULL, NULL,
        row_number() OVER (PARTITION BY district_key ORDER BY start_date, e.key)) AS calendar_order
FROM comp_events e LEFT JOIN event_districts d ON d.key = district_key
