SELECT line_id, strftime(day, '%Y%m%d')::INT AS date_key, property_key, customer_key, product_key,
       transaction_id, amount_per, quantity, worth::DECIMAL(21, 2) AS line_total, payment_method
FROM revenue_lines
JOIN property_keys USING (property_id)
JOIN customer_keys USING (customer_id)
JOIN (
    SELECT description, rank() OVER (ORDER BY description) AS product_key FROM transaction_line GROUP BY 1
) USING (description)
