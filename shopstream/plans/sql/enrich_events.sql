SELECT e.event_time, e.event_type, e.product_id, e.price, e.user_id, e.user_session, e.src_file,
       i.category_id, i.category_code, i.brand
FROM event_log AS e
LEFT JOIN item_catalog AS i ON e.product_id = i.product_id
