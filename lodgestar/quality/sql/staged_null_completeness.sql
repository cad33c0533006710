WITH outcomes(subject, lacks) AS (
    SELECT 'customers', first_name IS NULL OR last_name IS NULL FROM hotel_customer
    UNION ALL
    SELECT 'revenue', amount_per IS NULL OR transaction_date IS NULL
    FROM transaction_line LEFT JOIN transact t ON t.id = transaction_id
    UNION ALL SELECT 'payroll', pay_date IS NULL OR gross_pay IS NULL OR net_pay IS NULL FROM payroll
    UNION ALL SELECT 'gift_customers', first_name IS NULL OR last_name IS NULL FROM gift_customers
    UNION ALL SELECT 'gift_items', unnest(line_items).amount_per IS NULL OR sold_at IS NULL FROM gift_transactions
)
SELECT subject, count(lacks) AS records_checked, count(*) FILTER (NOT lacks) AS records_passed,
       count(*) FILTER (lacks) AS records_failed
FROM unnest(['customers', 'revenue', 'payroll', 'gift_customers', 'gift_items', 'total']) subjects(subject)
LEFT JOIN (SELECT * FROM outcomes UNION ALL SELECT 'total', lacks FROM outcomes) USING (subject)
GROUP BY subject
