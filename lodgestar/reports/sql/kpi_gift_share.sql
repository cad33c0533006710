SELECT *, if(hotel_revenue > 0, 100 * gift_revenue::DOUBLE / hotel_revenue, 0) AS gift_pct
FROM (
    SELECT (SELECT coalesce(sum(worth), 0) FROM recent_gifts) AS gift_revenue,
           (SELECT coalesce(sum(worth), 0) FROM recent_revenue) AS hotel_revenue
)
