WITH {{routes}},
v AS (
    SELECT json_extract_string(value, '$.common.mid') AS mid, topic_partition, record_offset,
        CASE WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT') OR (json_type(value, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.ts'), '[+-]?[0-9]+'))
             THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) END AS ts,
        CASE WHEN json_type(value, '$.page.page_id') = 'VARCHAR' THEN json_extract_string(value, '$.page.page_id') END AS page_id
    FROM routed WHERE topic = 'PAGE_LOG' AND json_type(value, '$.common') = 'OBJECT' AND json_type(value, '$.common.mid') = 'VARCHAR'
),
c AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER w <= 1800000 THEN 0 ELSE 1 END AS cut FROM v WHERE mid <> '' AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY mid ORDER BY ts, topic_partition, record_offset)
),
s AS (SELECT *, sum(cut) OVER (PARTITION BY mid ORDER BY ts, topic_partition, record_offset) AS session FROM c)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pages,
    first(page_id ORDER BY ts, topic_partition, record_offset) AS entry_page,
    last(page_id ORDER BY ts, topic_partition, record_offset) AS exit_page
FROM s GROUP BY mid, session
