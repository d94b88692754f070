WITH {{launches}}
SELECT log_date, mid, CASE WHEN log_date = '2026-04-03' THEN 'today' ELSE 'yesterday' END AS day
FROM first_launches WHERE log_date IN ('2026-04-03', '2026-04-02')
