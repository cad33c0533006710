SELECT year(day)::INT AS year, month(day)::INT AS month_num, monthname(day) AS month_name,
       strftime(day, '%Y-%m') AS period, sum(worth) AS revenue
FROM recent_revenue
GROUP BY ALL
ORDER BY year, month_num
