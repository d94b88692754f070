WITH {{routes}},
l AS (
    SELECT topic, value, json_extract_string(value, '$.common.mid') AS mid,
        CASE WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT') OR (json_type(value, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.ts'), '[+-]?[0-9]+'))
             THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) END AS ts
    FROM routed WHERE topic IN ('DISPLAY_LOG', 'ACTIONS_LOG') AND json_type(value, '$.common') = 'OBJECT' AND json_type(value, '$.common.mid') = 'VARCHAR'
),
e AS (
    SELECT topic, mid, ts, unnest(from_json(json_extract(value, CASE topic WHEN 'DISPLAY_LOG' THEN '$.displays' ELSE '$.actions' END), '["JSON"]')) AS x
    FROM l WHERE mid <> '' AND ts IS NOT NULL
        AND json_type(value, CASE topic WHEN 'DISPLAY_LOG' THEN '$.displays' ELSE '$.actions' END) = 'ARRAY'
),
i AS (
    SELECT topic, mid, ts, json_extract_string(x, '$.item') AS item FROM e
    WHERE json_extract_string(x, '$.item_type') = 'sku_id' AND json_type(x, '$.item') = 'VARCHAR' AND json_extract_string(x, '$.item') <> ''
),
d AS (SELECT item, mid, count(*) AS n, min(ts) AS first_ts FROM i WHERE topic = 'DISPLAY_LOG' GROUP BY ALL),
a AS (SELECT item, mid, max(ts) AS last_ts FROM i WHERE topic = 'ACTIONS_LOG' GROUP BY ALL)
SELECT item, sum(n)::BIGINT AS displays, count(*) AS devices, count(*) FILTER (last_ts >= first_ts) AS responded
FROM d LEFT JOIN a USING (item, mid) GROUP BY item
