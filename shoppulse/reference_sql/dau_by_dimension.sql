WITH {{launches}}
SELECT log_date, 'ch' AS dimension, ch AS dim_value, count(*)::BIGINT AS dau FROM first_launches GROUP BY ALL
UNION ALL SELECT log_date, 'vc', vc, count(*)::BIGINT FROM first_launches GROUP BY ALL
UNION ALL SELECT log_date, 'os', os, count(*)::BIGINT FROM first_launches GROUP BY ALL
UNION ALL SELECT log_date, 'ba', ba, count(*)::BIGINT FROM first_launches GROUP BY ALL
UNION ALL SELECT log_date, 'ar', ar, count(*)::BIGINT FROM first_launches GROUP BY ALL
