SELECT *, if(total_revenue > 0, 100 * total_payroll::DOUBLE / total_revenue, 0) AS labor_pct
FROM (
    SELECT coalesce(sum(dollars), 0) AS total_payroll, count(DISTINCT employee_id) AS emp_count,
           (SELECT coalesce(sum(worth), 0) FROM recent_revenue) AS total_revenue
    FROM recent_paychecks
)
