WITH parts AS (
    SELECT CAST(year(event_time AT TIME ZONE 'UTC') AS INTEGER) AS year,
           CAST(month(event_time AT TIME ZONE 'UTC') AS INTEGER) AS month,
           CAST(day(event_time AT TIME ZONE 'UTC') AS INTEGER) AS day,
           CAST(hour(event_time AT TIME ZONE 'UTC') * 100 + minute(event_time AT TIME ZONE 'UTC') AS INTEGER) AS hhmm
    FROM event_log WHERE event_time IS NOT NULL
)
SELECT year, month, day, hhmm,
       make_timestamptz(year, month, day, 0, 0, 0, 'UTC')
         + (hhmm // 100) * INTERVAL 1 HOUR + (hhmm % 100) * INTERVAL 1 MINUTE AS made_time
FROM parts
