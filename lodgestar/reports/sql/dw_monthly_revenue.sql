SELECT property_name, year(day)::INT AS year, month(day)::INT AS month_num, monthname(day) AS month_name,
       count(*) AS line_item_count, sum(worth) AS total_revenue, avg(worth)::DOUBLE AS avg_line_total
FROM revenue_lines JOIN calendar USING (day)
GROUP BY ALL
ORDER BY year, month_num, total_revenue DESC, property_name
