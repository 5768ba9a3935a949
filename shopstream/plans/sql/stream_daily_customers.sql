WITH days AS (
    SELECT to_timestamp(((epoch_us(event_time) + 43200000000) // 86400000000) * 86400) AS day, user_id FROM event_log
    WHERE event_type = 'purchase' AND event_time IS NOT NULL
)
SELECT day, count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS customer_count
FROM days GROUP BY day
