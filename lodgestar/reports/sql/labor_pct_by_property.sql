SELECT *,
       (((payroll * 10000000)::HUGEINT // (revenue * 100)::HUGEINT)::DECIMAL(30, 0) * 0.001)::DECIMAL(38, 2)
           AS labor_pct,
       labor_pct > 30 AS above_benchmark
FROM (
    SELECT property_name, revenue, coalesce(sum(dollars), 0) AS payroll
    FROM (SELECT property_id, property_name, sum(worth) AS revenue FROM recent_revenue GROUP BY ALL)
    LEFT JOIN recent_paychecks USING (property_id)
    WHERE revenue > 0
    GROUP BY ALL
)
ORDER BY (100 * payroll)::DOUBLE / (100 * revenue)::DOUBLE DESC, property_name, revenue DESC LIMIT 10
