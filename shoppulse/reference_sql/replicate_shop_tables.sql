WITH e AS (
    SELECT * FROM (SELECT DISTINCT ON (binlog_file, binlog_offset) * FROM db_change_entries)
    WHERE schema_name = 'shopdb' AND entry_type = 'ROWDATA' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
r AS (
    SELECT table_name, event_type, binlog_file, binlog_offset, unnest(generate_series(0, len(row_images) - 1)) AS k, row_images FROM e
),
i AS (
    SELECT * EXCLUDE (row_images), row_images[k + 1].after AS after,
        list_filter(row_images[k + 1].before, lambda c: c.name = 'id' AND NOT c.is_null)[-1].value AS old_id,
        list_filter(row_images[k + 1].after, lambda c: c.name = 'id' AND NOT c.is_null)[-1].value AS new_id
    FROM r
),
changes AS (
    SELECT table_name, old_id AS row_id, NULL AS value, binlog_file, binlog_offset, k, 0 AS part FROM i
    WHERE old_id IS NOT NULL AND (event_type = 'DELETE' OR event_type = 'UPDATE' AND new_id <> old_id)
    UNION ALL
    SELECT table_name, new_id, to_json(map_from_entries(list_transform(after, lambda c: {'k': c.name, 'v': c.value})))::VARCHAR, binlog_file, binlog_offset, k, 1 FROM i
    WHERE new_id IS NOT NULL AND event_type <> 'DELETE'
),
last AS (SELECT DISTINCT ON (table_name, row_id) * FROM changes ORDER BY table_name, row_id, binlog_file DESC, binlog_offset DESC, k DESC, part DESC)
SELECT table_name, row_id, value, binlog_file, binlog_offset FROM last WHERE value IS NOT NULL
