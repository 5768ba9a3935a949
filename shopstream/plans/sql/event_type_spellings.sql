WITH counts AS (SELECT event_type, count(*) AS rows FROM event_log GROUP BY event_type),
norm AS (
    SELECT event_type, rows,
           lower(regexp_replace(event_type, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS normalized
    FROM counts
)
SELECT event_type, rows, normalized, event_type = normalized AS exact FROM norm
