WITH {{orders}}
SELECT create_hour AS perhour, sum(total_amount)::DECIMAL(28, 2) AS gmv FROM orders WHERE create_date = '2026-04-05' GROUP BY ALL
