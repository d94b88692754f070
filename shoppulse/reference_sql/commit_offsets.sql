WITH n AS (
    SELECT 'gmv_hourly' AS group_id, 'order_info_changes' AS topic, topic_partition, max(record_offset) + 1 AS next_offset
    FROM order_topic_records GROUP BY topic_partition
)
SELECT group_id, topic, topic_partition, next_offset FROM n
UNION ALL
SELECT group_id, topic, topic_partition, next_offset FROM consumer_offsets c
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.group_id = c.group_id AND n.topic = c.topic AND n.topic_partition = c.topic_partition)
