WITH {{launches}},
{{orders}},
u AS (SELECT DISTINCT log_date, uid::VARCHAR AS user_id FROM launches WHERE uid <> 0)
SELECT u.log_date, count(DISTINCT u.user_id) AS active_users, count(DISTINCT o.user_id) AS buyers, count(o.user_id) AS orders,
    sum(o.total_amount)::DECIMAL(28, 2) AS gmv
FROM u LEFT JOIN orders o ON o.create_date = u.log_date AND o.user_id = u.user_id
GROUP BY u.log_date
