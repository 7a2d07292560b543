-- Current employees per department and hire year with a running total.
WITH c AS (
  SELECT d.name AS department_name, CAST(year(e.hire_date) AS INTEGER) AS hire_year,
         count(DISTINCT e.business_entity_id) AS employees
  FROM dept_history h
  JOIN department d ON d.department_id = h.department_id
  JOIN employee e ON e.business_entity_id = h.business_entity_id
  WHERE h.end_date IS NULL
  GROUP BY 1, 2
)
SELECT department_name, hire_year, employees,
       CAST(sum(employees) OVER (PARTITION BY department_name ORDER BY hire_year) AS BIGINT) AS cumulative_employees
FROM c
