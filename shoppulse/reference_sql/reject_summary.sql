WITH {{launches}}, {{orders}}, {{routes}}
SELECT 'app_log' AS source, strftime((received_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR, '%Y-%m-%d') AS arrival_date,
    CASE WHEN trim(line, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'empty'
         WHEN j IS NULL THEN 'bad_json' ELSE 'not_object' END AS reason,
    count(*)::BIGINT AS records
FROM rdoc WHERE j IS NULL OR json_type(j) <> 'OBJECT' GROUP BY ALL
UNION ALL
SELECT 'startup_log', strftime((received_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR, '%Y-%m-%d'), reason, count(*)::BIGINT
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'order', strftime((published_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR, '%Y-%m-%d'), reason, count(*)::BIGINT
FROM ojudged WHERE reason IS NOT NULL GROUP BY ALL
