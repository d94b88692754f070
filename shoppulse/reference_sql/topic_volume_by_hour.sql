WITH {{routes}}
SELECT strftime((received_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR, '%Y-%m-%d') AS arrival_date,
    strftime((received_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR, '%H') AS arrival_hour, topic, count(*)::BIGINT AS records
FROM routed GROUP BY ALL
