WITH per_file AS (
    SELECT src_file, count(*) AS rows,
           count(DISTINCT (event_time, event_type, product_id, price, user_id, user_session)) AS distinct_rows_struct
    FROM event_log GROUP BY src_file
),
distinct_rows AS (
    SELECT src_file, count(*) AS distinct_rows
    FROM (SELECT DISTINCT src_file, event_time, event_type, product_id, price, user_id, user_session FROM event_log) AS d GROUP BY src_file
),
distinct_keys AS (
    SELECT src_file, count(*) AS distinct_keys
    FROM (SELECT DISTINCT src_file, event_type, product_id, price, user_id, user_session FROM event_log) AS d GROUP BY src_file
)
SELECT p.src_file, p.rows, r.distinct_rows, p.rows - r.distinct_rows AS repeated_rows, k.distinct_keys
FROM per_file AS p
JOIN distinct_rows AS r USING (src_file)
JOIN distinct_keys AS k USING (src_file)
