WITH months AS (
    SELECT (date_trunc('month', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS month, price FROM event_log
    WHERE event_type = 'purchase' AND event_time IS NOT NULL
)
SELECT month, CASE WHEN count(*) = count(price) THEN CAST(sum(price) AS DECIMAL(20, 2)) END AS sales, count(*) AS purchases FROM months GROUP BY month
