SELECT DISTINCT name AS property_name,
       (SELECT min(day) FROM revenue_lines JOIN calendar USING (day)) AS first_day,
       (SELECT max(day) FROM revenue_lines JOIN calendar USING (day)) AS last_day
FROM hotel_property
ORDER BY property_name
