SELECT 'order_info_changes' AS topic, topic_partition, record_offset, published_at, payload AS value
FROM (SELECT DISTINCT ON (topic_partition, record_offset) * FROM order_topic_records)
