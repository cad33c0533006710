SELECT hotel_id, sum(amount) AS spend
FROM transact JOIN customer_keys USING (customer_id)
WHERE hotel_id IN (SELECT id FROM hotel_property)
GROUP BY hotel_id, customer_id
