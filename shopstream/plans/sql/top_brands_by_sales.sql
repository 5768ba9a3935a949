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
sales AS (
    SELECT brand, CAST(sum(price) AS DECIMAL(20, 2)) AS sales FROM purchases
    WHERE brand IS NOT NULL GROUP BY brand HAVING sum(price) IS NOT NULL
)
SELECT brand, sales, CAST(row_number() OVER (ORDER BY sales DESC, brand ASC) AS INTEGER) AS rank
FROM sales
ORDER BY sales DESC, brand ASC
LIMIT 10
