SELECT property_name, city, state, day_type, count(*) AS checkin_count
FROM checkins JOIN calendar USING (day)
GROUP BY ALL
