WITH {{orders}}
SELECT '2026-04-05' AS create_date, sum(total_amount)::DECIMAL(28, 2) AS gmv FROM orders WHERE create_date = '2026-04-05'
