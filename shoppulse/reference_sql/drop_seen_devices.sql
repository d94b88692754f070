WITH {{launches}}
SELECT log_date, mid, ts, topic_partition, record_offset FROM first_launches f
WHERE NOT EXISTS (SELECT 1 FROM device_admissions a WHERE a.log_date = f.log_date AND a.mid = f.mid)
