WITH {{launches}}
SELECT log_date, open_ad_id, count(*)::BIGINT AS shows, count(*) FILTER (WHERE open_ad_skip_ms > 0)::BIGINT AS skipped,
    avg(open_ad_ms)::DOUBLE AS avg_ad_ms
FROM launches WHERE open_ad_id <> 0 GROUP BY log_date, open_ad_id
