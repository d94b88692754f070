WITH {{launches}},
firsts AS (SELECT mid, min(log_date) AS first_date FROM launches GROUP BY mid),
news AS (SELECT first_date AS log_date, count(*) AS n FROM firsts GROUP BY first_date),
dau AS (SELECT log_date, count(DISTINCT mid) AS dau FROM launches GROUP BY log_date)
SELECT d.log_date, d.dau::BIGINT AS dau, coalesce(n.n, 0)::BIGINT AS new_mid
FROM dau d LEFT JOIN news n USING (log_date)
