WITH {{launches}}
SELECT DISTINCT mid FROM launches WHERE log_date < '2026-04-03'
