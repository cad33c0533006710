SELECT property_id, day AS sale_day, count(amount) AS bills, coalesce(sum(amount), 0) AS hotel_revenue,
       count(rounded_total) AS receipts, coalesce(sum(rounded_total), 0) AS gift_revenue
FROM (
    SELECT hotel_id AS property_id, transaction_date::DATE AS day, amount FROM transact
    UNION ALL BY NAME SELECT property_id, day, rounded_total FROM receipts WHERE fault IS NULL
)
WHERE property_id IN (SELECT id FROM hotel_property)
GROUP BY ALL
