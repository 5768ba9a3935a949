WITH merged AS (
    SELECT event_time, event_type, product_id, price, user_id, user_session
    FROM event_log
    WHERE src_file LIKE 'data_202%_%'
      AND EXISTS (SELECT 1 FROM event_log AS t WHERE t.src_file LIKE 'data_2022_%')
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_type, product_id, price, user_id, user_session ORDER BY event_time ASC NULLS LAST) AS rn
    FROM merged
),
lagged AS (
    SELECT *, lag(event_time) OVER (PARTITION BY event_type, product_id, price, user_id, user_session ORDER BY rn) AS prev_time
    FROM numbered
),
flagged AS (
    SELECT *, CASE WHEN prev_time IS NULL OR event_time - prev_time > INTERVAL 1 SECOND
                   THEN 1 ELSE 0 END AS new_burst
    FROM lagged
),
grouped AS (
    SELECT *, sum(new_burst) OVER (
        PARTITION BY event_type, product_id, price, user_id, user_session ORDER BY event_time ASC NULLS LAST
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
    FROM flagged
)
SELECT event_time, event_type, product_id, price, user_id, user_session, prev_time,
       epoch_us(event_time) - epoch_us(prev_time) AS gap_us,
       CAST(new_burst AS INTEGER) AS new_burst,
       CAST(burst AS BIGINT) AS burst,
       CAST(rn AS INTEGER) AS rn
FROM grouped
