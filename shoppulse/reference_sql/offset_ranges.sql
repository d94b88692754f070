SELECT make_timestamptz((epoch_us(published_at) // 10000000) * 10000000) AS batch_start, topic_partition,
    min(record_offset) AS from_offset, max(record_offset) + 1 AS until_offset
FROM order_topic_records GROUP BY ALL
