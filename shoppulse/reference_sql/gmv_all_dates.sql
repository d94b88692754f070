WITH {{orders}}
SELECT create_date, count(*)::BIGINT AS orders, sum(total_amount)::DECIMAL(28, 2) AS gmv FROM orders GROUP BY ALL
