SELECT event_type, count(*) AS count,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS percentage
FROM event_log GROUP BY event_type
