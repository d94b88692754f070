WITH {{launches}},
l AS (SELECT strftime((received_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR, '%Y-%m-%d') AS arrival_date,
             epoch_us(received_at) - ts * 1000 AS delay_us FROM launches)
SELECT arrival_date,
    CASE WHEN delay_us < 0 THEN 'ahead' WHEN delay_us < 60000000 THEN 'under_1m'
         WHEN delay_us < 3600000000 THEN 'under_1h' WHEN delay_us < 86400000000 THEN 'under_1d' ELSE 'over_1d' END AS bucket,
    count(*)::BIGINT AS launches
FROM l GROUP BY ALL
