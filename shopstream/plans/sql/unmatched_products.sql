SELECT e.product_id, count(*) AS events, min(e.event_time) AS first_seen, max(e.event_time) AS last_seen
FROM event_log AS e
WHERE e.product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM item_catalog AS i WHERE i.product_id = e.product_id)
GROUP BY e.product_id
