SELECT hotel_revenue::DOUBLE / room_total AS target, list(amenity_id::VARCHAR) AS amenities
FROM hotel_totals LEFT JOIN hotel_amenities USING (property_id)
WHERE room_total > 0
GROUP BY property_id, target
