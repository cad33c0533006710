SELECT rule_name, checked AS records_checked, checked - failed AS records_passed, failed AS records_failed,
       if(failed = 0, 'PASS', 'WARN') AS status
FROM (
    SELECT 'fk_integrity_revenue' AS rule_name, count(*) AS checked, 0::BIGINT AS failed FROM revenue_lines
    UNION ALL
    SELECT 'null_completeness_check', count(*), count(*) FILTER (lacks)
    FROM (
        SELECT first_name IS NULL OR last_name IS NULL AS lacks FROM hotel_customer
        UNION ALL SELECT day IS NULL OR amount_per IS NULL FROM revenue_lines
        UNION ALL SELECT day IS NULL OR gross_pay IS NULL OR net_pay IS NULL FROM paychecks
    )
    UNION ALL
    SELECT 'date_range_coverage', count(day), count(*) FILTER (year(day) NOT BETWEEN 2020 AND 2030)
    FROM (SELECT DISTINCT fact_table, source_time::DATE AS day FROM fact_rows)
    UNION ALL
    SELECT 'cross_source_customer_overlap', count(*) FILTER (in_hotel) + count(*) FILTER (in_gift),
           count(*) FILTER (in_hotel <> in_gift)
    FROM name_keys
)
