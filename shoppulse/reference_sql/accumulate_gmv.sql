WITH {{orders}}
SELECT create_date, create_hour, sum(total_amount)::DECIMAL(28, 2) AS gmv FROM orders GROUP BY ALL
