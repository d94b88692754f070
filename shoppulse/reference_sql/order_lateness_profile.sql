WITH {{orders}},
l AS (SELECT strftime((published_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR, '%Y-%m-%d') AS pub_date,
             epoch_us(published_at) - (epoch_us(strptime(create_time, '%Y-%m-%d %H:%M:%S')) - 28800000000) AS delay_us
      FROM orders)
SELECT pub_date,
    CASE WHEN delay_us < 0 THEN 'ahead' WHEN delay_us < 60000000 THEN 'under_1m'
         WHEN delay_us < 3600000000 THEN 'under_1h' WHEN delay_us < 86400000000 THEN 'under_1d' ELSE 'over_1d' END AS bucket,
    count(*)::BIGINT AS orders
FROM l GROUP BY ALL
