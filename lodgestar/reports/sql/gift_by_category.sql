SELECT category, sum(worth) AS revenue, count(*) AS items_sold
FROM recent_gifts
GROUP BY ALL
ORDER BY revenue DESC, category
