WITH {{launches}},
b AS (SELECT *, epoch_us(received_at) // 10000000 AS batch FROM launches)
SELECT log_date, mid, topic_partition, record_offset, received_at, ar, ba, ch, is_new, md, os, uid, vc,
    entry, loading_time, open_ad_id, open_ad_ms, open_ad_skip_ms, log_hour, ts
FROM (SELECT *, row_number() OVER (PARTITION BY log_date, mid
        ORDER BY batch DESC, ts, received_at, topic_partition, record_offset) AS rn FROM b)
WHERE rn = 1
