WITH chosen AS (SELECT name FROM hotel_property WHERE id IN (SELECT located_at FROM gift_shops))
SELECT *
FROM (
    SELECT h.id AS property_id, h.name AS property_name,
           (SELECT coalesce(sum(worth), 0) FROM recent_revenue r WHERE r.property_id = h.id) AS hotel_revenue,
           (SELECT coalesce(sum(worth), 0) FROM recent_gifts g WHERE g.property_id = h.id) AS gift_shop_revenue
    FROM hotel_property h
    WHERE h.name IN (SELECT name FROM chosen) OR NOT EXISTS (SELECT * FROM chosen)
)
WHERE hotel_revenue + gift_shop_revenue > 0
ORDER BY hotel_revenue + gift_shop_revenue DESC, property_id LIMIT 10
