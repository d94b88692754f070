SELECT binlog_file, binlog_offset, executed_at, coalesce(len(row_images), 0)::INTEGER AS row_count
FROM (SELECT DISTINCT ON (binlog_file, binlog_offset) * FROM db_change_entries)
WHERE schema_name = 'shopdb' AND table_name = 'order_info' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
