SELECT property_id, property_name, room_total,
       (SELECT count(*) FROM hotel_amenities a WHERE a.property_id = h.property_id) AS amenity_count,
       hotel_revenue AS revenue,
       if(room_total > 0, hotel_revenue::DOUBLE / room_total, NULL) AS revenue_per_room
FROM hotel_totals h
