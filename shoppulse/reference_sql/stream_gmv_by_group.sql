WITH {{orders}},
s AS (SELECT group_id, topic_partition, next_offset FROM consumer_offsets WHERE topic = 'order_info_changes'),
g AS (SELECT DISTINCT group_id FROM s)
SELECT group_id, create_date, create_hour, sum(total_amount)::DECIMAL(28, 2) AS gmv
FROM g CROSS JOIN orders o LEFT JOIN s USING (group_id, topic_partition)
WHERE s.next_offset IS NULL OR o.record_offset >= s.next_offset
GROUP BY ALL
