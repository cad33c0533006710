SELECT fact_table, count(DISTINCT day) AS days_checked, count(DISTINCT missing) AS days_missing,
       count(missing) AS rows_affected, min(missing) AS first_missing, max(missing) AS last_missing
FROM unnest(['fact_revenue', 'fact_checkin', 'fact_gift_shop_sales', 'fact_payroll']) facts(fact_table)
LEFT JOIN (
    SELECT fact_table, source_time::DATE AS day, if(year(day) BETWEEN 2020 AND 2030, NULL, day) AS missing
    FROM fact_rows
) USING (fact_table)
GROUP BY fact_table
