SELECT property_id, event_date, if(isodow(event_date) >= 6, 'Weekend', 'Weekday') AS day_type,
       count(*) FILTER (event_code = 'checkin') AS checkins, count(*) FILTER (event_code = 'checkout') AS checkouts
FROM hotel_event
WHERE event_code IN ('checkin', 'checkout') AND property_id IN (SELECT id FROM hotel_property)
GROUP BY ALL
