WITH {{launches}},
h AS (SELECT log_hour, count(*) AS n FROM first_launches WHERE log_date = '2026-04-03' GROUP BY log_hour)
SELECT '2026-04-03' AS log_date,
    coalesce((SELECT to_json(map_from_entries(list((log_hour, n) ORDER BY log_hour))) FROM h)::VARCHAR, '{}') AS hours
