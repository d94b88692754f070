WITH rec AS (
    SELECT DISTINCT ON (topic_partition, record_offset) topic_partition, record_offset, line FROM app_log_records
),
doc AS (SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM rec),
obj AS (SELECT *, json_type(j, '$.ts') AS t, json_extract_string(j, '$.ts') AS s FROM doc
        WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
v AS (SELECT topic_partition, record_offset,
        CASE WHEN t IN ('BIGINT', 'UBIGINT') OR (t = 'VARCHAR' AND regexp_full_match(s, '[+-]?[0-9]+')) THEN TRY_CAST(s AS BIGINT) END AS ts
      FROM obj)
SELECT topic_partition, record_offset, ts,
    strftime(make_timestamp((ts + 28800000) * 1000), '%Y-%m-%d') AS log_date,
    strftime(make_timestamp((ts + 28800000) * 1000), '%H') AS log_hour
FROM v WHERE ts IS NOT NULL
