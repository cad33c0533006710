SELECT property_id, month_num, count(*) FILTER (year(day) = 2025 AND month(day) = month_num) AS actual,
       count(*) FILTER (day BETWEEN '2023-01-01' AND '2025-09-30') / 33 AS baseline
FROM (SELECT id AS property_id, unnest([10, 11, 12]) AS month_num FROM hotel_property)
LEFT JOIN checkins USING (property_id)
GROUP BY property_id, month_num
