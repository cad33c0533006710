SELECT *, if(total_hotel_revenue > 0, 100 * total_gift_shop_revenue::DOUBLE / total_hotel_revenue, 0) AS gift_pct
FROM (
    SELECT property_id, property_name, hotel_revenue, gift_shop_revenue,
           hotel_revenue + gift_shop_revenue AS combined,
           sum(hotel_revenue) OVER () AS total_hotel_revenue,
           sum(gift_shop_revenue) OVER () AS total_gift_shop_revenue
    FROM hotel_totals
    WHERE hotel_revenue > 0 OR gift_shop_revenue > 0
)
ORDER BY combined DESC, hotel_revenue DESC, property_id LIMIT 15
