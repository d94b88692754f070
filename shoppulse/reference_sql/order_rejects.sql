WITH {{orders}}
SELECT topic_partition, record_offset, payload, reason FROM ojudged WHERE reason IS NOT NULL
