SELECT min(src_file) AS table_name
FROM event_log
WHERE src_file LIKE 'data_2022_%'
HAVING min(src_file) IS NOT NULL
