WITH hotels AS (SELECT * FROM hotel_totals WHERE room_total > 0)
SELECT a.amenity_id AS amenity_a, b.amenity_id AS amenity_b, count(*) AS hotel_count,
       sum(hotel_revenue)::DOUBLE / sum(room_total) AS per_room_with,
       ((SELECT sum(hotel_revenue) FROM hotels) - sum(hotel_revenue))::DOUBLE
           / nullif((SELECT sum(room_total) FROM hotels) - sum(room_total), 0) AS per_room_without
FROM hotels JOIN hotel_amenities a USING (property_id) JOIN hotel_amenities b USING (property_id)
WHERE a.amenity_id <= b.amenity_id
GROUP BY 1, 2
