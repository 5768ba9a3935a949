SELECT table_name, CAST(row_number() OVER (ORDER BY table_name) AS INTEGER) AS position
FROM (SELECT DISTINCT src_file AS table_name FROM event_log WHERE src_file LIKE 'data_202%_%') AS t
