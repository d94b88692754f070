WITH {{launches}}
SELECT '2026-04-03' AS log_date, count(*)::BIGINT AS dau FROM first_launches WHERE log_date = '2026-04-03'
