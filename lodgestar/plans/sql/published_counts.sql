SELECT (SELECT count(*) FROM hotel_property WHERE id IN (SELECT located_at FROM shops)) AS properties,
       (SELECT count(*) FROM products) AS products,
       count(c.day) AS transactions, 0 AS skipped, count(*) - count(c.day) AS outside_calendar
FROM gift_lines LEFT JOIN calendar c USING (day)
