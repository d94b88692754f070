WITH {{routes}}
SELECT topic_partition, record_offset, received_at, line,
    CASE WHEN trim(line, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'empty'
         WHEN j IS NULL THEN 'bad_json'
         ELSE 'not_object' END AS reason
FROM rdoc WHERE j IS NULL OR json_type(j) <> 'OBJECT'
