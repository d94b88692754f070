WITH {{orders}},
c AS (
    SELECT user_id, max(create_time) AS last_order, count(*) AS orders, sum(total_amount)::DECIMAL(28, 2) AS gmv
    FROM orders WHERE user_id <> '' GROUP BY user_id
)
SELECT user_id, last_order, orders, gmv,
    1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS recency,
    1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency,
    1 + 5 * (rank() OVER (ORDER BY gmv) - 1) // count(*) OVER () AS monetary
FROM c
