SELECT 'hotel_event' AS table_name, 5 AS column_count, count(*) AS row_count,
       min(event_date)::TIMESTAMP AS first_time, max(event_date)::TIMESTAMP AS last_time
FROM hotel_event
UNION ALL SELECT 'transact', 7, count(*), min(transaction_date), max(transaction_date) FROM transact
UNION ALL SELECT 'gift_transactions', 8, count(*), min(sold_at), max(sold_at) FROM gift_transactions
UNION ALL SELECT 'hotel_property', 11, count(*), NULL, NULL FROM hotel_property
UNION ALL SELECT 'hotel_customer', 9, count(*), NULL, NULL FROM hotel_customer
UNION ALL SELECT 'transaction_line', 5, count(*), NULL, NULL FROM transaction_line
UNION ALL SELECT 'employee', 14, count(*), NULL, NULL FROM employee
UNION ALL SELECT 'payroll', 14, count(*), NULL, NULL FROM payroll
UNION ALL SELECT 'gift_shops', 8, count(*), NULL, NULL FROM gift_shops
UNION ALL SELECT 'gift_products', 5, count(*), NULL, NULL FROM gift_products
UNION ALL SELECT 'gift_customers', 6, count(*), NULL, NULL FROM gift_customers
