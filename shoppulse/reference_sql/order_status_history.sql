WITH e AS (
    SELECT * FROM (SELECT DISTINCT ON (binlog_file, binlog_offset) * FROM db_change_entries)
    WHERE schema_name = 'shopdb' AND table_name = 'order_info' AND entry_type = 'ROWDATA' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
r AS (SELECT event_type, executed_at, binlog_file, binlog_offset, unnest(generate_series(0, len(row_images) - 1)) AS k, row_images FROM e),
i AS (
    SELECT * EXCLUDE (row_images),
        list_filter(row_images[k + 1].before, lambda c: c.name = 'id' AND NOT c.is_null)[-1].value AS old_id,
        list_filter(row_images[k + 1].after, lambda c: c.name = 'id' AND NOT c.is_null)[-1].value AS new_id,
        list_filter(row_images[k + 1].after, lambda c: c.name = 'order_status')[-1].value AS status
    FROM r
),
v AS (
    SELECT old_id AS order_id, true AS gone, NULL AS status, executed_at, binlog_file, binlog_offset, k, 0 AS part FROM i
    WHERE old_id IS NOT NULL AND (event_type = 'DELETE' OR event_type = 'UPDATE' AND new_id <> old_id)
    UNION ALL
    SELECT new_id, false, status, executed_at, binlog_file, binlog_offset, k, 1 FROM i WHERE new_id IS NOT NULL AND event_type <> 'DELETE'
),
b AS (
    SELECT *, coalesce(lag(gone) OVER w, true) AS was_gone, lag(status) OVER w AS was_status FROM v
    WINDOW w AS (PARTITION BY order_id ORDER BY binlog_file, binlog_offset, k, part)
),
c AS (
    SELECT *, lead(executed_at) OVER (PARTITION BY order_id ORDER BY binlog_file, binlog_offset, k, part) AS valid_to FROM b
    WHERE CASE WHEN gone THEN NOT was_gone ELSE was_gone OR was_status IS DISTINCT FROM status END
)
SELECT binlog_file, binlog_offset, k::INTEGER AS row_index, order_id, status AS order_status, executed_at AS valid_from, valid_to
FROM c WHERE NOT gone
