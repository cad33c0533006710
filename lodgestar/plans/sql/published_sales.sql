-- The open dataset's transactions without their numbers, whose order is deliberately left open.
SELECT day AS transaction_date, property_id, product_id, quantity, sale_amount, payment_method, payment_status
FROM gift_lines JOIN calendar USING (day)
