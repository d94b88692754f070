WITH {{routes}}
SELECT strftime((received_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR, '%Y-%m-%d') AS arrival_date, line, count(*)::BIGINT AS copies
FROM robj GROUP BY ALL
