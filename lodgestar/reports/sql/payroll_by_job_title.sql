SELECT job_title, employment_type, count(DISTINCT employee_id) AS employees, sum(dollars) AS payroll,
       sum(hours_regular + hours_overtime) AS hours, sum(hours_overtime) AS overtime_hours,
       if(hours > 0, sum(dollars)::DOUBLE / hours, NULL) AS cost_per_hour,
       if(hours > 0, 100 * overtime_hours::DOUBLE / hours, NULL) AS overtime_pct
FROM recent_paychecks JOIN employee e ON e.id = employee_id
GROUP BY 1, 2
