WITH {{orders}}
SELECT topic_partition, record_offset, ct AS create_time,
    CASE WHEN reason IS DISTINCT FROM 'bad_create_time' THEN substr(ct, 1, 10) END AS create_date,
    CASE WHEN reason IS DISTINCT FROM 'bad_create_time' THEN substr(ct, 12, 2) END AS create_hour
FROM ojudged WHERE is_obj
