WITH {{launches}},
order_topic_records AS (
    SELECT row_number() OVER ()::INTEGER AS topic_partition, 0::BIGINT AS record_offset, executed_at AS published_at,
        to_json(map_from_entries(list_transform(after, lambda c: {'k': c.name, 'v': c.value})))::VARCHAR AS payload
    FROM (
        SELECT executed_at, unnest(row_images).after AS after FROM (SELECT DISTINCT ON (binlog_file, binlog_offset) * FROM db_change_entries)
        WHERE schema_name = 'shopdb' AND table_name = 'order_info' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
    )
),
{{orders}},
firsts AS (SELECT mid, min(log_date) AS log_date FROM launches GROUP BY mid),
news AS (SELECT log_date, count(*) AS new_mid FROM firsts GROUP BY log_date),
dau AS (SELECT log_date, count(DISTINCT mid) AS dau FROM launches GROUP BY log_date),
gmv AS (SELECT create_date AS log_date, sum(total_amount)::DECIMAL(28, 2) AS order_amount FROM orders GROUP BY create_date)
SELECT log_date AS report_date, coalesce(dau, 0) AS dau, coalesce(new_mid, 0) AS new_mid, order_amount
FROM dau FULL JOIN gmv USING (log_date) LEFT JOIN news USING (log_date)
