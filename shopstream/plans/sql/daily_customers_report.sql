WITH merged AS (
    SELECT event_time, event_type, product_id, price, user_id, user_session
    FROM event_log
    WHERE src_file LIKE 'data_202%_%'
      AND EXISTS (SELECT 1 FROM event_log AS t WHERE t.src_file LIKE 'data_2022_%')
),
first_events AS (
    SELECT min(event_time) AS event_time, event_type, product_id, price, user_id, user_session
    FROM merged
    GROUP BY event_type, product_id, price, user_id, user_session
),
warehouse AS (
    SELECT e.event_time, e.event_type, e.product_id, e.price, e.user_id, e.user_session,
           i.category_id, i.category_code, i.brand
    FROM first_events AS e
    LEFT JOIN item_catalog AS i ON e.product_id = i.product_id
),
purchases AS (
    SELECT * FROM warehouse WHERE event_type = 'purchase'
),
days AS (SELECT to_timestamp(((epoch_us(event_time) + 43200000000) // 86400000000) * 86400) AS day, user_id FROM purchases)
SELECT day,
       count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS customer_count,
       CASE WHEN day IS NOT NULL THEN strftime(day AT TIME ZONE 'UTC', '%b') END AS month_label
FROM days GROUP BY day ORDER BY day
