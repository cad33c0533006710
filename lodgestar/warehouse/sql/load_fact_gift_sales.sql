SELECT strftime(day, '%Y%m%d')::INT AS date_key, property_key, shop_key, gift_product_key,
       coalesce(id, 0) AS transaction_id, sale_amount, quantity, worth::DECIMAL(21, 2) AS line_total,
       payment_method, payment_status
FROM gift_lines
JOIN property_keys USING (property_id)
JOIN (SELECT id AS store_id, rank() OVER (ORDER BY id) AS shop_key FROM shops) USING (store_id)
JOIN (SELECT id AS product_id, rank() OVER (ORDER BY id) AS gift_product_key FROM products) USING (product_id)
