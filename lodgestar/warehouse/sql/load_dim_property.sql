SELECT rank() OVER (ORDER BY id) AS property_key, id AS property_id, name, street_address, city, state, zip
FROM hotel_property
