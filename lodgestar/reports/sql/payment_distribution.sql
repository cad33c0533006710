SELECT *, if(sum(revenue) OVER () > 0, 100 * revenue::DOUBLE / sum(revenue) OVER (), 0) AS share_pct
FROM (SELECT payment_method, count(*) AS line_count, sum(worth) AS revenue FROM recent_revenue GROUP BY ALL)
ORDER BY revenue DESC, payment_method
