SELECT property_id, name AS property_name, count(*) AS stays, count(DISTINCT customer_id) AS guests,
       count(DISTINCT customer_id) FILTER (year(next_checkin) <= 2025) AS returning_guests,
       avg(next_checkin - checkout_date) FILTER (year(next_checkin) <= 2025) AS days_between_stays,
       100 * returning_guests / guests AS returning_pct
FROM arrivals JOIN stays USING (customer_id, property_id, checkin_date) JOIN hotel_property ON id = property_id
WHERE year(checkin_date) BETWEEN 2023 AND 2025
GROUP BY 1, 2
