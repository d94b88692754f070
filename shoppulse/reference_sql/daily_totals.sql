WITH {{launches}}, {{orders}},
firsts AS (SELECT mid, min(log_date) AS first_date FROM launches GROUP BY mid)
SELECT 1 AS seq, 'dau' AS id, '当日日活数' AS name,
    (SELECT count(*) FROM first_launches WHERE log_date = '2026-04-03')::DECIMAL(28, 2) AS value
UNION ALL
SELECT 2, 'new_mid', '新增设备数', (SELECT count(*) FROM firsts WHERE first_date = '2026-04-03')::DECIMAL(28, 2)
UNION ALL
SELECT 3, 'order_amount', '当日交易额', (SELECT sum(total_amount) FROM orders WHERE create_date = '2026-04-03')::DECIMAL(28, 2)
