WITH hotels AS (SELECT * FROM hotel_totals WHERE room_total > 0)
SELECT group_key, count(*) AS hotel_count, sum(hotel_revenue)::DOUBLE / sum(room_total) AS per_room_with,
       ((SELECT sum(hotel_revenue) FROM hotels) - sum(hotel_revenue))::DOUBLE
           / nullif((SELECT sum(room_total) FROM hotels) - sum(room_total), 0) AS per_room_without
FROM hotels
JOIN (SELECT DISTINCT property_id, entry.group_key AS group_key FROM amenity_entries) USING (property_id)
WHERE group_key IS NOT NULL
GROUP BY group_key
