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
)
SELECT event_time, event_type, product_id, price, user_id, user_session FROM first_events
