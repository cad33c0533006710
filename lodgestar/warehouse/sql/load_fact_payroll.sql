SELECT id AS payroll_id, strftime(day, '%Y%m%d')::INT AS date_key, property_key, employee_key,
       pay_period_start, pay_period_end, hours_regular, hours_overtime,
       gross_pay::BIGINT AS gross_pay, federal_tax::BIGINT AS federal_tax, state_tax::BIGINT AS state_tax,
       social_security::BIGINT AS social_security, medicare::BIGINT AS medicare, net_pay::BIGINT AS net_pay,
       federal_tax::BIGINT + state_tax + social_security + medicare AS total_deductions
FROM paychecks
JOIN property_keys USING (property_id)
JOIN (SELECT id AS employee_id, rank() OVER (ORDER BY id) AS employee_key FROM employee) USING (employee_id)
