WITH {{routes}}
SELECT topic, topic_partition, record_offset, value FROM routed
