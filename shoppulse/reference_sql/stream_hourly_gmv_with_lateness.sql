WITH {{orders}},
o AS (SELECT *, epoch_us(published_at) // 10000000 AS b,
             epoch_us(strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS ev FROM orders),
pb AS (SELECT b, max(ev) AS mx FROM o GROUP BY b),
wm AS (SELECT b, max(mx) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 7200000000 AS w FROM pb)
SELECT create_date, create_hour, sum(total_amount)::DECIMAL(28, 2) AS gmv
FROM o JOIN wm USING (b)
WHERE w IS NULL OR (ev - (ev % 3600000000)) + 3600000000 > w
GROUP BY ALL
