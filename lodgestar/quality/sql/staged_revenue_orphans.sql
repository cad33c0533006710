WITH staged AS (
    SELECT hotel_id, customer_id, description, transaction_date
    FROM transaction_line JOIN transact t ON t.id = transaction_id
),
flags AS (
    SELECT hotel_id NOT IN (SELECT id FROM hotel_property) AS no_hotel,
           customer_id NOT IN (SELECT id FROM hotel_customer) AS no_customer,
           description NOT IN (SELECT description FROM staged WHERE year(transaction_date) < 2025) AS no_product
    FROM staged
)
SELECT count(*) AS records_checked, count(*) FILTER (no_hotel) AS orphan_property,
       count(*) FILTER (no_customer) AS orphan_customer, count(*) FILTER (no_product) AS orphan_product,
       orphan_property + orphan_customer + orphan_product AS records_failed,
       records_checked - records_failed AS records_passed,
       count(*) FILTER (no_hotel OR no_customer OR no_product) AS rows_failed,
       if(records_failed = 0, 'PASS', 'WARN') AS status
FROM flags
