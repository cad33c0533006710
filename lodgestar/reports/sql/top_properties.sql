SELECT row_number() OVER (ORDER BY revenue DESC, property_name)::INT AS place, *
FROM (SELECT property_name, sum(worth) AS revenue FROM recent_revenue GROUP BY ALL)
ORDER BY place LIMIT 10
