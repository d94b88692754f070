WITH {{launches}}
SELECT mid, min(log_date) AS first_date, max(log_date) AS last_date, count(DISTINCT log_date)::BIGINT AS active_days
FROM launches GROUP BY mid
