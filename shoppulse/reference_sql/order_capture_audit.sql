WITH {{orders}},
e AS (
    SELECT unnest(row_images).after AS after FROM (SELECT DISTINCT ON (binlog_file, binlog_offset) * FROM db_change_entries)
    WHERE schema_name = 'shopdb' AND table_name = 'order_info' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
),
i AS (
    SELECT list_filter(after, lambda c: c.name = 'id')[-1].value AS order_id,
        list_sort(list_transform(after, lambda c: {'k': c.name, 'v': to_json(c.value)::VARCHAR}))::VARCHAR AS content
    FROM e
),
m AS (
    SELECT json_extract_string(j, '$.id') AS order_id,
        list_sort(list_transform(json_keys(j), lambda k: {'k': k, 'v': json_extract(j, '$."' || k || '"')::VARCHAR}))::VARCHAR AS content
    FROM oparsed WHERE is_obj AND json_type(j, '$.id') = 'VARCHAR'
),
c AS (
    SELECT order_id, content, count(*) FILTER (side = 'i') AS inserted, count(*) FILTER (side = 'm') AS published
    FROM (SELECT 'i' AS side, * FROM i UNION ALL SELECT 'm', * FROM m) WHERE order_id <> '' GROUP BY ALL
),
o AS (SELECT order_id, sum(inserted)::BIGINT AS inserted, sum(published)::BIGINT AS published, bool_or(inserted = 0) AS altered FROM c GROUP BY order_id)
SELECT order_id, inserted, published,
    CASE WHEN inserted = 0 THEN 'unknown' WHEN published < inserted THEN 'lost' WHEN altered THEN 'altered'
         WHEN published > inserted THEN 'repeated' ELSE 'ok' END AS status
FROM o
