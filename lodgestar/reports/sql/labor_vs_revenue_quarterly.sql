SELECT *, if(revenue > 0, 100 * payroll::DOUBLE / revenue, NULL) AS labor_pct,
       CASE WHEN revenue <= 0 THEN NULL WHEN payroll < 0.25 * revenue THEN 'low'
            WHEN payroll > 0.35 * revenue THEN 'high' ELSE 'within' END AS band
FROM (
    SELECT property_id, h.name AS property_name, year(day)::INT AS year, quarter(day)::INT AS quarter,
           coalesce(sum(dollars), 0) AS payroll, coalesce(sum(worth), 0) AS revenue
    FROM (
        SELECT property_id, day, worth FROM revenue_lines
        UNION ALL BY NAME SELECT property_id, day, dollars FROM paychecks
    )
    JOIN calendar USING (day)
    JOIN hotel_property h ON h.id = property_id
    GROUP BY ALL
)
