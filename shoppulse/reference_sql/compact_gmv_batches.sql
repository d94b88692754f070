WITH {{orders}}
SELECT create_date, create_hour, sum(total_amount)::DECIMAL(28, 2) AS gmv FROM orders
WHERE published_at < TIMESTAMPTZ '2026-04-15 00:00:00+08:00' GROUP BY ALL
