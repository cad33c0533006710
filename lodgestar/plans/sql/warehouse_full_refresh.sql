SELECT *, if(row_count > 0, 'OK', 'EMPTY') AS status
FROM (
    SELECT 'dim_date' AS table_name, count(*) AS row_count FROM calendar
    UNION ALL SELECT 'dim_property', count(*) FROM hotel_property
    UNION ALL SELECT 'dim_customer', count(*) FROM hotel_customer
    UNION ALL SELECT 'dim_product', count(DISTINCT description) FROM transaction_line
    UNION ALL SELECT 'dim_employee', count(*) FROM employee
    UNION ALL SELECT 'dim_amenity', count(DISTINCT amenity_id) FROM hotel_amenities
    UNION ALL SELECT 'dim_shop', count(DISTINCT id) FROM gift_shops
    UNION ALL SELECT 'dim_gift_product', count(DISTINCT id) FROM gift_products
    UNION ALL SELECT 'fact_revenue', count(*) FROM revenue_lines
    UNION ALL SELECT 'fact_checkin', count(*) FROM checkins
    UNION ALL SELECT 'fact_gift_shop_sales', count(*) FROM gift_lines
    UNION ALL SELECT 'fact_payroll', count(*) FROM paychecks
    UNION ALL SELECT 'fact_property_amenity', count(*) FROM hotel_amenities
)
