SELECT property_id, h.name AS property_name, year(event_date)::INT AS year, month(event_date)::INT AS month,
       count(*) AS checkin_count
FROM hotel_event LEFT JOIN hotel_property h ON h.id = property_id
WHERE event_code = 'checkin'
GROUP BY ALL
ORDER BY year, month, checkin_count DESC, property_id
