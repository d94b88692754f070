WITH e AS (
    SELECT * FROM (SELECT DISTINCT ON (binlog_file, binlog_offset) * FROM db_change_entries)
    WHERE schema_name = 'shopdb' AND table_name = 'order_info' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
),
m AS (
    SELECT binlog_file, binlog_offset,
        map_from_entries(list_transform(row_images[len(row_images)].after, lambda c: {'k': c.name, 'v': c.value})) AS image
    FROM e
)
SELECT binlog_file, binlog_offset, image['id'] AS order_id, to_json(image)::VARCHAR AS value FROM m
