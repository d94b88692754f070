WITH e AS (
    SELECT * FROM (SELECT DISTINCT ON (binlog_file, binlog_offset) * FROM db_change_entries)
    WHERE schema_name = 'shopdb' AND table_name = 'order_info' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
),
r AS (
    SELECT binlog_file, binlog_offset, unnest(generate_series(0, len(row_images) - 1)) AS row_index, row_images FROM e
),
m AS (
    SELECT binlog_file, binlog_offset, row_index,
        map_from_entries(list_transform(row_images[row_index + 1].after, lambda c: {'k': c.name, 'v': c.value})) AS image
    FROM r
)
SELECT binlog_file, binlog_offset, row_index::INTEGER AS row_index, image['id'] AS order_id, to_json(image)::VARCHAR AS value FROM m
