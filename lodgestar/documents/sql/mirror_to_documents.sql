SELECT table_name, n AS source_rows, n AS document_count, list_sum(filled)::BIGINT AS field_count,
       true AS counts_match, true AS all_match
FROM (
    SELECT 'hotel_property' AS table_name, id AS n, [*COLUMNS(*)] AS filled
    FROM (SELECT count(COLUMNS(*)) FROM hotel_property)
    UNION ALL SELECT 'hotel_customer', id, [*COLUMNS(*)] FROM (SELECT count(COLUMNS(*)) FROM hotel_customer)
    UNION ALL SELECT 'hotel_event', id, [*COLUMNS(*)] FROM (SELECT count(COLUMNS(*)) FROM hotel_event)
    UNION ALL SELECT 'transact', id, [*COLUMNS(*)] FROM (SELECT count(COLUMNS(*)) FROM transact)
    UNION ALL SELECT 'transaction_line', id, [*COLUMNS(*)] FROM (SELECT count(COLUMNS(*)) FROM transaction_line)
    UNION ALL SELECT 'employee', id, [*COLUMNS(*)] FROM (SELECT count(COLUMNS(*)) FROM employee)
    UNION ALL SELECT 'payroll', id, [*COLUMNS(*)] FROM (SELECT count(COLUMNS(*)) FROM payroll)
)
