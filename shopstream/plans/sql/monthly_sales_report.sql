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
months AS (SELECT (date_trunc('month', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS month, price FROM purchases),
sales AS (SELECT month, CASE WHEN count(*) = count(price) THEN CAST(sum(price) AS DECIMAL(20, 2)) END AS sales FROM months GROUP BY month)
SELECT month, sales, CASE WHEN sales IS NOT NULL THEN CASE WHEN (sign(CAST(sales * 100 AS HUGEINT)) * ((abs(CAST(sales * 100 AS HUGEINT)) + 5000000) // 10000000)) < 0 THEN '-' ELSE '' END || CAST(abs((sign(CAST(sales * 100 AS HUGEINT)) * ((abs(CAST(sales * 100 AS HUGEINT)) + 5000000) // 10000000))) // 10 AS VARCHAR) || '.' || CAST(abs((sign(CAST(sales * 100 AS HUGEINT)) * ((abs(CAST(sales * 100 AS HUGEINT)) + 5000000) // 10000000))) % 10 AS VARCHAR) END AS sales_label, CASE WHEN month IS NOT NULL THEN strftime(month AT TIME ZONE 'UTC', '%b') END AS month_label
FROM sales ORDER BY month
