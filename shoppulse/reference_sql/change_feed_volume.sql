SELECT strftime((executed_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR, '%Y-%m-%d') AS exec_date, schema_name, table_name, event_type,
    count(*)::BIGINT AS entries, sum(coalesce(len(row_images), 0))::BIGINT AS row_count
FROM (SELECT DISTINCT ON (binlog_file, binlog_offset) * FROM db_change_entries)
WHERE entry_type = 'ROWDATA' GROUP BY ALL
