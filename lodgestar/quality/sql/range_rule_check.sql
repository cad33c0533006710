WITH outcomes(rule_name, passes) AS (
    SELECT 'bill_amount', amount >= 0 FROM transact
    UNION ALL SELECT 'line_quantity', quantity >= 1 FROM transaction_line
    UNION ALL SELECT 'gift_quantity', unnest(line_items).quantity >= 1 FROM gift_transactions
    UNION ALL SELECT 'pay_hours', hours_regular + hours_overtime BETWEEN 0 AND 336 FROM payroll
    UNION ALL
    SELECT 'net_pay', net_pay = gross_pay::BIGINT - federal_tax - state_tax - social_security - medicare
    FROM payroll
    UNION ALL SELECT 'bill_date', year(transaction_date) BETWEEN 2020 AND 2030 FROM transact
    UNION ALL SELECT 'event_date', year(event_date) BETWEEN 2020 AND 2030 FROM hotel_event
    UNION ALL SELECT 'gift_date', year(sold_at) BETWEEN 2020 AND 2030 FROM gift_transactions
)
SELECT rule_name, count(passes) AS records_checked, count(*) FILTER (passes) AS records_passed,
       count(*) FILTER (NOT passes) AS records_failed, if(records_failed = 0, 'PASS', 'WARN') AS status
FROM unnest([
    'bill_amount', 'line_quantity', 'gift_quantity', 'pay_hours', 'net_pay', 'bill_date', 'event_date', 'gift_date'
]) rules(rule_name)
LEFT JOIN outcomes USING (rule_name)
GROUP BY rule_name
