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
vals AS (
    SELECT 'event_time' AS column_name, epoch_us(event_time) / 1e6 AS value, event_time IS NULL AS missing FROM warehouse
    UNION ALL SELECT 'event_type', NULL::DOUBLE, event_type IS NULL FROM warehouse
    UNION ALL SELECT 'price', CAST(price AS DOUBLE), price IS NULL FROM warehouse
    UNION ALL SELECT 'user_id', CAST(user_id AS DOUBLE), user_id IS NULL FROM warehouse
)
SELECT column_name, count(*) AS n, count(*) FILTER (WHERE missing) AS n_missing,
       min(value) AS min,
       quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median,
       avg(value) AS mean,
       quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM vals GROUP BY column_name
