WITH {{launches}}
SELECT log_date, count(DISTINCT mid)::BIGINT AS dau FROM launches GROUP BY log_date
