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
counts AS (SELECT (date_trunc('month', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS month, event_type, count(*) AS count FROM warehouse GROUP BY ALL)
SELECT month, event_type, count,
       CAST(count AS DOUBLE) / CAST(sum(count) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM counts
