WITH {{routes}},
l AS (
    SELECT json_extract_string(value, '$.common.mid') AS mid, json_extract_string(value, '$.page.page_id') AS page_id,
        CASE WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT') OR (json_type(value, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.ts'), '[+-]?[0-9]+'))
             THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) END AS ts
    FROM routed WHERE topic = 'PAGE_LOG' AND json_type(value, '$.common') = 'OBJECT' AND json_type(value, '$.common.mid') = 'VARCHAR'
        AND json_type(value, '$.page.page_id') = 'VARCHAR'
),
v AS (SELECT *, strftime(make_timestamp((ts + 28800000) * 1000), '%Y-%m-%d') AS log_date FROM l WHERE mid <> '' AND ts IS NOT NULL),
s1 AS (SELECT log_date, mid, min(ts) AS t FROM v WHERE page_id = 'home' GROUP BY ALL),
s2 AS (SELECT log_date, mid, min(ts) AS t FROM v JOIN s1 USING (log_date, mid) WHERE page_id = 'good_detail' AND ts >= t GROUP BY ALL),
s3 AS (SELECT log_date, mid, min(ts) AS t FROM v JOIN s2 USING (log_date, mid) WHERE page_id = 'cart' AND ts >= t GROUP BY ALL),
s4 AS (SELECT log_date, mid, min(ts) AS t FROM v JOIN s3 USING (log_date, mid) WHERE page_id = 'trade' AND ts >= t GROUP BY ALL),
s5 AS (SELECT log_date, mid, min(ts) AS t FROM v JOIN s4 USING (log_date, mid) WHERE page_id = 'payment' AND ts >= t GROUP BY ALL),
steps(step, page_id) AS (VALUES (1, 'home'), (2, 'good_detail'), (3, 'cart'), (4, 'trade'), (5, 'payment')),
reached AS (
    SELECT log_date, 1 AS step FROM s1 UNION ALL SELECT log_date, 2 FROM s2 UNION ALL SELECT log_date, 3 FROM s3
    UNION ALL SELECT log_date, 4 FROM s4 UNION ALL SELECT log_date, 5 FROM s5
)
SELECT d.log_date, s.step, s.page_id, count(r.step) AS devices
FROM (SELECT DISTINCT log_date FROM s1) d CROSS JOIN steps s LEFT JOIN reached r ON r.log_date = d.log_date AND r.step = s.step
GROUP BY ALL
