SELECT id, employee_id, property_id, pay_period_start::TIMESTAMP AS pay_period_start,
       pay_period_end::TIMESTAMP AS pay_period_end, pay_date::TIMESTAMP AS pay_date,
       hours_regular::DOUBLE AS hours_regular, hours_overtime::DOUBLE AS hours_overtime,
       gross_pay::BIGINT AS gross_pay, net_pay::BIGINT AS net_pay
FROM payroll
