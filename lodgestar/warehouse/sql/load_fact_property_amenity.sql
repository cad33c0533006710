SELECT property_key, dense_rank() OVER (ORDER BY amenity_id) AS amenity_key
FROM hotel_amenities JOIN property_keys USING (property_id)
