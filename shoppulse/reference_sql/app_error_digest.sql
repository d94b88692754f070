WITH {{routes}},
e AS (
    SELECT received_at, CASE WHEN json_type(value, '$.common.vc') = 'VARCHAR' THEN json_extract_string(value, '$.common.vc') END AS vc,
        CASE WHEN json_type(value, '$.err.msg') = 'VARCHAR' THEN regexp_split_to_array(json_extract_string(value, '$.err.msg'), '\n|\r|\\n')[1] END AS headline,
        CASE WHEN json_type(value, '$.common.mid') = 'VARCHAR' AND json_extract_string(value, '$.common.mid') <> '' THEN json_extract_string(value, '$.common.mid') END AS mid
    FROM routed WHERE topic = 'ERROR_LOG'
)
SELECT vc, headline, count(*) AS errors, count(DISTINCT mid) AS devices, min(received_at) AS first_received, max(received_at) AS last_received
FROM e GROUP BY vc, headline
