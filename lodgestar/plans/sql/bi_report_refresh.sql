WITH measures AS (
    SELECT day, worth AS revenue, transaction_id FROM revenue_lines
    UNION ALL BY NAME SELECT day, id AS event_id FROM checkins
    UNION ALL BY NAME SELECT day, dollars, employee_id FROM paychecks
    UNION ALL BY NAME SELECT day, worth AS gift_revenue FROM gift_lines
),
totals AS (
    SELECT period, coalesce(sum(revenue), 0) AS revenue, count(DISTINCT transaction_id) AS transactions,
           count(event_id) AS checkins, coalesce(sum(dollars), 0) AS payroll,
           count(DISTINCT employee_id) AS employees, coalesce(sum(gift_revenue), 0) AS gift_revenue
    FROM (SELECT year(day)::VARCHAR AS period FROM calendar UNION SELECT 'all')
    LEFT JOIN (SELECT *, unnest([year(day)::VARCHAR, 'all']) AS period FROM measures) USING (period)
    GROUP BY period
)
SELECT t.*,
       coalesce(100 * t.payroll::DOUBLE / nullif(t.revenue, 0), 0) AS labor_pct,
       coalesce(100 * t.gift_revenue::DOUBLE / nullif(t.revenue, 0), 0) AS gift_pct,
       coalesce(100 * (t.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0), 0) AS yoy_pct
FROM totals t
LEFT JOIN totals earlier ON try_cast(earlier.period AS INT) = try_cast(t.period AS INT) - 1
