SELECT h.name AS property_name, year(event_date)::INT AS yr, month(event_date)::INT AS mo,
       count(*) AS checkin_count
FROM hotel_event JOIN hotel_property h ON h.id = property_id
WHERE event_code = 'checkin'
GROUP BY ALL
ORDER BY yr, mo, checkin_count DESC, property_name
