SELECT src_file, count(*) AS rows,
       count(*) FILTER (WHERE event_time IS NULL) AS null_time,
       count(*) FILTER (WHERE event_type IS NULL) AS null_type,
       count(*) FILTER (WHERE product_id IS NULL) AS null_product,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user,
       count(*) FILTER (WHERE user_session IS NULL) AS null_session,
       min(event_time) AS min_time, max(event_time) AS max_time
FROM event_log GROUP BY src_file
