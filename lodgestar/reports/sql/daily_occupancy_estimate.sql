WITH nights AS (
    SELECT property_id, room_total, DATE '2023-01-01' + unnest(range(1096))::INT AS night FROM hotel_totals
),
slept AS (SELECT property_id, checkin_date + unnest(range(nights))::INT AS night, customer_id FROM stays)
SELECT property_id, night, count(customer_id) AS occupied, room_total,
       if(room_total > 0, 100 * count(customer_id)::DOUBLE / room_total, NULL) AS occupancy_pct
FROM nights LEFT JOIN slept USING (property_id, night)
GROUP BY property_id, night, room_total
