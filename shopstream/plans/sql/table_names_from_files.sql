WITH names AS (
    SELECT folder, file_name, nullif(lower(regexp_replace(file_name[1:-5], '[^A-Za-z0-9_]', '', 'g')), '') AS table_name
    FROM (SELECT DISTINCT folder, file_name FROM landing_lines) AS f
    WHERE suffix(file_name, '.csv')
),
named AS (
    SELECT *, table_name IS NOT NULL AND count(*) OVER (PARTITION BY folder, table_name) > 1 AS collides FROM names
)
SELECT folder, file_name, table_name, collides FROM named
