WITH {{orders}}
SELECT CASE WHEN create_date = '2026-04-05' THEN 'today' ELSE 'yesterday' END AS day, create_hour AS perhour,
    sum(total_amount)::DECIMAL(28, 2) AS gmv
FROM orders WHERE create_date IN ('2026-04-05', '2026-04-04') GROUP BY ALL
