WITH {{routes}}
SELECT topic_partition, record_offset, received_at, line AS value FROM robj
