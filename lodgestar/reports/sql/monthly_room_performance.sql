WITH measures AS (
    SELECT property_id, DATE '2023-01-01' + unnest(range(1096))::INT AS day, room_total FROM hotel_totals
    UNION ALL BY NAME
    SELECT property_id, checkin_date + unnest(range(nights))::INT AS day, customer_id FROM stays
    UNION ALL BY NAME SELECT property_id, day, worth FROM revenue_lines
)
SELECT property_id, year(day)::INT AS year, month(day)::INT AS month_num,
       sum(room_total)::BIGINT AS available_nights, count(customer_id) AS occupied_nights,
       coalesce(sum(worth), 0) AS revenue,
       if(available_nights > 0, 100 * occupied_nights / available_nights, NULL) AS occupancy_pct,
       if(available_nights > 0, revenue::DOUBLE / available_nights, NULL) AS revenue_per_available,
       if(occupied_nights > 0, revenue::DOUBLE / occupied_nights, NULL) AS revenue_per_occupied
FROM measures JOIN property_keys USING (property_id)
WHERE year(day) BETWEEN 2023 AND 2025
GROUP BY 1, 2, 3
