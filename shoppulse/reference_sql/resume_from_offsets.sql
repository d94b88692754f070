WITH r AS (SELECT DISTINCT ON (topic_partition, record_offset) * FROM order_topic_records),
s AS (SELECT topic_partition, next_offset FROM consumer_offsets WHERE group_id = 'gmv_hourly' AND topic = 'order_info_changes')
SELECT r.topic_partition, r.record_offset, r.published_at, r.payload
FROM r LEFT JOIN s USING (topic_partition)
WHERE s.next_offset IS NULL OR r.record_offset >= s.next_offset
