WITH lines AS (SELECT * FROM revenue_lines JOIN calendar USING (day))
SELECT property_name, year(day)::INT AS year, month(day)::INT AS month_num, monthname(day) AS month_name,
       strftime(day, '%Y-%m') AS period, sum(worth) AS total_revenue
FROM lines
WHERE property_name IN (SELECT property_name FROM lines GROUP BY 1 ORDER BY sum(worth) DESC, 1 LIMIT 10)
GROUP BY ALL
