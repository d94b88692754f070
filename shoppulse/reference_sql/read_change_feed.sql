SELECT DISTINCT ON (binlog_file, binlog_offset) * FROM db_change_entries
