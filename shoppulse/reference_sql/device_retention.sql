WITH {{launches}},
firsts AS (SELECT mid, min(log_date) AS cohort_date FROM launches GROUP BY mid),
pairs AS (SELECT DISTINCT mid, log_date FROM launches),
dates AS (SELECT DISTINCT log_date FROM launches)
SELECT f.cohort_date,
    count(DISTINCT f.mid)::BIGINT AS new_devices,
    CASE WHEN strftime(CAST(f.cohort_date AS DATE) + 1, '%Y-%m-%d') IN (SELECT log_date FROM dates)
         THEN count(DISTINCT p1.mid) END::BIGINT AS day1,
    CASE WHEN strftime(CAST(f.cohort_date AS DATE) + 7, '%Y-%m-%d') IN (SELECT log_date FROM dates)
         THEN count(DISTINCT p7.mid) END::BIGINT AS day7
FROM firsts f
LEFT JOIN pairs p1 ON p1.mid = f.mid AND p1.log_date = strftime(CAST(f.cohort_date AS DATE) + 1, '%Y-%m-%d')
LEFT JOIN pairs p7 ON p7.mid = f.mid AND p7.log_date = strftime(CAST(f.cohort_date AS DATE) + 7, '%Y-%m-%d')
GROUP BY f.cohort_date
