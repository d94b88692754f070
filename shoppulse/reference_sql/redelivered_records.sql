SELECT 'app_raw_log' AS topic, topic_partition, record_offset, count(*)::BIGINT AS deliveries
FROM app_log_records GROUP BY topic_partition, record_offset HAVING count(*) > 1
UNION ALL
SELECT 'order_info_changes', topic_partition, record_offset, count(*)::BIGINT
FROM order_topic_records GROUP BY topic_partition, record_offset HAVING count(*) > 1
