SELECT id AS event_id, strftime(day, '%Y%m%d')::INT AS date_key, property_key, customer_key, event_code
FROM checkins JOIN property_keys USING (property_id) JOIN customer_keys USING (customer_id)
