SELECT rank() OVER (ORDER BY id) AS employee_key, id AS employee_id, first_name, last_name, email,
       job_title, employment_type, base_salary::BIGINT AS base_salary, property_id
FROM employee
