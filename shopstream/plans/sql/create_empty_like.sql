SELECT event_time, event_type, product_id, price, user_id, user_session FROM event_log WHERE false
