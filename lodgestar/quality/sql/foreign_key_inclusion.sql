WITH declared(child, parent_table) AS (
    VALUES ('hotel_event.property_id', 'hotel_property'), ('hotel_event.customer_id', 'hotel_customer'),
           ('transact.hotel_id', 'hotel_property'), ('transact.customer_id', 'hotel_customer'),
           ('transaction_line.transaction_id', 'transact'), ('employee.property_id', 'hotel_property'),
           ('payroll.property_id', 'hotel_property'), ('payroll.employee_id', 'employee'),
           ('gift_shops.located_at', 'hotel_property'), ('gift_transactions.store_id', 'gift_shops'),
           ('gift_transactions.customer_id', 'gift_customers')
),
children(child, id) AS (
    SELECT 'hotel_event.property_id', property_id FROM hotel_event
    UNION ALL SELECT 'hotel_event.customer_id', customer_id FROM hotel_event
    UNION ALL SELECT 'transact.hotel_id', hotel_id FROM transact
    UNION ALL SELECT 'transact.customer_id', customer_id FROM transact
    UNION ALL SELECT 'transaction_line.transaction_id', transaction_id FROM transaction_line
    UNION ALL SELECT 'employee.property_id', property_id FROM employee
    UNION ALL SELECT 'payroll.property_id', property_id FROM payroll
    UNION ALL SELECT 'payroll.employee_id', employee_id FROM payroll
    UNION ALL SELECT 'gift_shops.located_at', located_at FROM gift_shops
    UNION ALL SELECT 'gift_transactions.store_id', store_id FROM gift_transactions
    UNION ALL SELECT 'gift_transactions.customer_id', customer_id FROM gift_transactions
),
parents(parent_table, id) AS (
    SELECT 'hotel_property', id FROM hotel_property
    UNION SELECT 'hotel_customer', id FROM hotel_customer
    UNION SELECT 'transact', id FROM transact
    UNION SELECT 'employee', id FROM employee
    UNION SELECT 'gift_shops', id FROM gift_shops
    UNION SELECT 'gift_customers', id FROM gift_customers
)
SELECT split_part(d.child, '.', 1) AS child_table, split_part(d.child, '.', 2) AS child_column, d.parent_table,
       count(c.child) AS row_count, count(c.child) - count(c.id) AS null_rows,
       count(c.id) FILTER (p.id IS NULL) AS orphan_rows,
       count(DISTINCT c.id) FILTER (p.id IS NULL) AS orphan_values
FROM declared d
LEFT JOIN children c ON c.child = d.child
LEFT JOIN parents p ON p.parent_table = d.parent_table AND p.id = c.id
GROUP BY ALL
