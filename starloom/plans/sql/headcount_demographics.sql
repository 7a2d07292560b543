-- Current headcount by department, gender and marital status with roll-up subtotals.
WITH c AS (
  SELECT d.name AS department_name, e.business_entity_id,
         upper(trim(e.gender)) AS gender, upper(trim(e.marital_status)) AS marital_status
  FROM dept_history h
  JOIN department d ON d.department_id = h.department_id
  JOIN employee e ON e.business_entity_id = h.business_entity_id
  WHERE h.end_date IS NULL
)
SELECT CAST(3 - grouping(department_name) - grouping(gender) - grouping(marital_status) AS INTEGER) AS grouping_level,
       department_name, gender, marital_status, count(DISTINCT business_entity_id) AS headcount
FROM c
GROUP BY ROLLUP (department_name, gender, marital_status)
