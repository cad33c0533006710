SELECT property_id, year(day) AS year, count(*) AS line_count, count(DISTINCT transaction_id) AS transactions,
       count(DISTINCT customer_id) AS customers
FROM revenue_lines JOIN calendar USING (day)
GROUP BY CUBE (property_id, year(day))
