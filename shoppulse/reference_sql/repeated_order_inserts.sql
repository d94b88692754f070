WITH {{orders}}
SELECT id AS order_id, count(*)::BIGINT AS copies, sum(total_amount)::DECIMAL(28, 2) AS counted_amount,
    min(published_at) AS first_published_at
FROM orders GROUP BY id HAVING count(*) > 1
