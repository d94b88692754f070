WITH {{routes}}
SELECT topic, value, count(*)::BIGINT AS copies FROM routed GROUP BY topic, value
