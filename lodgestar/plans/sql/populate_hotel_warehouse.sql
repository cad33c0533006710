SELECT *, CASE WHEN table_name = 'dim_date' THEN 20301231
               WHEN table_name LIKE 'dim%' THEN nullif(row_count, 0) END AS max_key
FROM (
    SELECT 'dim_date' AS table_name, count(*) AS row_count FROM calendar
    UNION ALL SELECT 'dim_property', count(*) FROM hotel_property
    UNION ALL SELECT 'dim_customer', count(*) FROM hotel_customer
    UNION ALL SELECT 'dim_product', count(DISTINCT description) FROM transaction_line
    UNION ALL SELECT 'fact_revenue', count(*) FROM revenue_lines
    UNION ALL SELECT 'fact_checkin', count(*) FROM checkins
)
