WITH {{launches}}
SELECT topic_partition, record_offset, line, reason FROM judged WHERE reason IS NOT NULL
