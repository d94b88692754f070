WITH {{launches}},
{{orders}},
{{routes}},
inserts AS (
    SELECT coalesce(len(row_images), 0) AS n FROM (SELECT DISTINCT ON (binlog_file, binlog_offset) * FROM db_change_entries)
    WHERE schema_name = 'shopdb' AND table_name = 'order_info' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
)
SELECT 'stream_route_logs' AS job, (SELECT count(*) FROM rec) AS records_read,
    (SELECT count(*) FROM rec) - (SELECT count(*) FROM obj) AS rejected, (SELECT count(*) FROM routed) AS rows_stored
UNION ALL
SELECT 'stream_order_inserts', (SELECT count(*) FROM (SELECT DISTINCT binlog_file, binlog_offset FROM db_change_entries)), 0,
    (SELECT sum(n)::BIGINT FROM inserts)
UNION ALL
SELECT 'stream_first_launches', (SELECT count(*) FROM rec), (SELECT count(*) FROM judged WHERE reason IS NOT NULL),
    (SELECT count(*) FROM first_launches)
UNION ALL
SELECT 'stream_hourly_gmv', (SELECT count(*) FROM orec), (SELECT count(*) FROM ojudged WHERE reason IS NOT NULL),
    (SELECT count(*) FROM (SELECT DISTINCT create_date, create_hour FROM orders))
