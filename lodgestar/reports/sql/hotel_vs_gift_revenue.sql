SELECT * EXCLUDE (room_total), hotel_revenue + gift_shop_revenue AS combined_revenue,
       -- Thousandths of a percent, cut toward zero, round to hundredths exactly as the true ratio does.
       if(hotel_revenue > 0,
          ((gift_shop_revenue * 10000000)::HUGEINT // (hotel_revenue * 100)::HUGEINT)::DECIMAL(30, 0) * 0.001,
          0)::DECIMAL(38, 2) AS gift_pct_of_hotel
FROM hotel_totals
WHERE hotel_revenue > 0 OR gift_shop_revenue > 0
ORDER BY combined_revenue DESC, property_id
