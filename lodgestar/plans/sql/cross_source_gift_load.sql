SELECT table_name, row_count, if(row_count > 0, 'OK', 'EMPTY') AS status, skipped
FROM (
    SELECT 'dim_shop' AS table_name, count(*) AS row_count, NULL::BIGINT AS skipped FROM shops
    UNION ALL SELECT 'dim_gift_product', count(*), NULL FROM products
    UNION ALL SELECT 'fact_gift_shop_sales', count(*), (SELECT count(*) FROM gift_rejects) FROM gift_lines
)
