SELECT property_name, category AS product_category, count(*) AS items_sold, sum(worth) AS category_revenue
FROM gift_lines
GROUP BY ALL
ORDER BY property_name, category_revenue DESC, product_category
