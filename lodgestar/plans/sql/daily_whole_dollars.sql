SELECT property_name, day, sum(worth - worth % 1) AS dollars FROM revenue_lines GROUP BY ALL
