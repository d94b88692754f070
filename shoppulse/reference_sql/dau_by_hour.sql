WITH {{launches}}
SELECT log_hour AS perhour, count(*)::BIGINT AS dau FROM first_launches WHERE log_date = '2026-04-03' GROUP BY log_hour
