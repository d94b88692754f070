WITH b AS (
    SELECT 'app_raw_log' AS topic, topic_partition, min(record_offset) AS earliest, max(record_offset) + 1 AS end_offset
    FROM app_log_records GROUP BY topic_partition
    UNION ALL
    SELECT 'order_info_changes', topic_partition, min(record_offset), max(record_offset) + 1
    FROM order_topic_records GROUP BY topic_partition
),
g AS (SELECT DISTINCT group_id, topic FROM consumer_offsets)
SELECT g.group_id, g.topic, b.topic_partition, c.next_offset, b.end_offset,
    b.end_offset - least(CASE WHEN c.next_offset IS NULL OR c.next_offset < b.earliest THEN b.earliest ELSE c.next_offset END, b.end_offset) AS lag
FROM g JOIN b USING (topic)
LEFT JOIN consumer_offsets c ON c.group_id = g.group_id AND c.topic = g.topic AND c.topic_partition = b.topic_partition
