WITH e AS (
    SELECT * FROM (SELECT DISTINCT ON (binlog_file, binlog_offset) * FROM db_change_entries)
    WHERE schema_name = 'shopdb' AND table_name IN ('order_info', 'order_detail') AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
),
r AS (
    SELECT table_name, binlog_file, binlog_offset, unnest(generate_series(0, len(row_images) - 1)) AS row_index, row_images FROM e
),
m AS (
    SELECT table_name, binlog_file, binlog_offset, row_index::INTEGER AS row_index,
        map_from_entries(list_transform(row_images[row_index + 1].after, lambda c: {'k': c.name, 'v': c.value})) AS image
    FROM r
),
o AS (
    SELECT DISTINCT ON (id) * FROM (SELECT image['id'] AS id, * FROM m WHERE table_name = 'order_info')
    ORDER BY id, binlog_file, binlog_offset, row_index
)
SELECT l.binlog_file, l.binlog_offset, l.row_index, l.image['id'] AS line_id, l.image['order_id'] AS order_id,
    l.image['sku_id'] AS sku_id, l.image['sku_name'] AS sku_name, l.image['order_price'] AS order_price, l.image['sku_num'] AS sku_num,
    o.image['user_id'] AS user_id, o.image['province_id'] AS province_id, o.image['create_time'] AS order_create_time
FROM m l JOIN o ON l.image['order_id'] = o.id
WHERE l.table_name = 'order_detail' AND o.id <> ''
