WITH keys(table_name, key_columns, key_values) AS (
    SELECT 'hotel_property', 'id', list(id::VARCHAR) FROM hotel_property
    UNION ALL SELECT 'hotel_customer', 'id', list(id::VARCHAR) FROM hotel_customer
    UNION ALL SELECT 'hotel_event', 'id', list(id::VARCHAR) FROM hotel_event
    UNION ALL SELECT 'transact', 'id', list(id::VARCHAR) FROM transact
    UNION ALL SELECT 'transaction_line', 'id', list(id::VARCHAR) FROM transaction_line
    UNION ALL SELECT 'employee', 'id', list(id::VARCHAR) FROM employee
    UNION ALL SELECT 'payroll', 'id', list(id::VARCHAR) FROM payroll
    UNION ALL SELECT 'gift_shops', 'id', list(id::VARCHAR) FROM gift_shops
    UNION ALL SELECT 'gift_products', 'id', list(id::VARCHAR) FROM gift_products
    UNION ALL SELECT 'gift_transactions', 'id', list(id::VARCHAR) FROM gift_transactions
    UNION ALL SELECT 'gift_customers', 'id', list(id::VARCHAR) FROM gift_customers
    UNION ALL SELECT 'hotel_property', 'name', list(name) FROM hotel_property
    UNION ALL SELECT 'gift_products', 'name', list(name) FROM gift_products
    UNION ALL SELECT 'gift_transactions', 'doc_id', list(doc_id::VARCHAR) FROM gift_transactions
    UNION ALL
    SELECT 'payroll', 'employee_id,pay_period_start', list(employee_id || ',' || pay_period_start) FROM payroll
    UNION ALL
    SELECT 'hotel_event', 'customer_id,property_id,event_code,event_date',
           list(customer_id || ',' || property_id || ',' || event_code || ',' || event_date)
    FROM hotel_event
),
copies AS (
    SELECT table_name, key_columns, value, count(*) AS n
    FROM (SELECT table_name, key_columns, unnest(key_values) AS value FROM keys)
    GROUP BY ALL
)
SELECT table_name, key_columns, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       count(value) FILTER (n > 1) AS repeated_keys,
       coalesce(sum(n - 1) FILTER (value IS NOT NULL), 0)::BIGINT AS extra_rows,
       null_rows = 0 AND repeated_keys = 0 AS is_key
FROM (SELECT table_name, key_columns FROM keys) LEFT JOIN copies USING (table_name, key_columns)
GROUP BY table_name, key_columns
