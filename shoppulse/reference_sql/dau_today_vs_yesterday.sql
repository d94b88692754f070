WITH {{launches}}
SELECT CASE WHEN log_date = '2026-04-03' THEN 'today' ELSE 'yesterday' END AS day, log_hour AS perhour, count(*)::BIGINT AS dau
FROM first_launches WHERE log_date IN ('2026-04-03', '2026-04-02') GROUP BY ALL
