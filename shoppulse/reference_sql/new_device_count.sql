WITH {{launches}},
firsts AS (SELECT mid, min(log_date) AS first_date FROM launches GROUP BY mid)
SELECT '2026-04-03' AS log_date, count(*) FILTER (WHERE first_date = '2026-04-03')::BIGINT AS new_mid FROM firsts
