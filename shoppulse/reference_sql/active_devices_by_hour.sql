WITH {{launches}}
SELECT log_date, log_hour, count(DISTINCT mid)::BIGINT AS devices, count(*)::BIGINT AS launches
FROM launches GROUP BY log_date, log_hour
