SELECT property_name, revenue, count(DISTINCT amenity_id) AS amenity_count
FROM (SELECT property_id, property_name, sum(worth) AS revenue FROM recent_revenue GROUP BY ALL)
LEFT JOIN hotel_amenities USING (property_id)
WHERE revenue > 0
GROUP BY ALL
