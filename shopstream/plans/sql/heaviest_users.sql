WITH counts AS (
    SELECT user_id, count(*) AS events FROM event_log WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, events, CAST(events AS DOUBLE) / (SELECT count(*) FROM event_log) AS share,
       CAST(row_number() OVER (ORDER BY events DESC, user_id ASC) AS INTEGER) AS rank
FROM counts
ORDER BY events DESC, user_id ASC
LIMIT 10
