-- Tenure in days on 2014-12-31 of current staff per department.
WITH c AS (
  SELECT DISTINCT d.name AS department_name, e.business_entity_id,
         CAST(DATE '2014-12-31' - e.hire_date AS INTEGER) AS days
  FROM dept_history h
  JOIN department d ON d.department_id = h.department_id
  JOIN employee e ON e.business_entity_id = h.business_entity_id
  WHERE h.end_date IS NULL AND e.hire_date <= DATE '2014-12-31'
)
SELECT department_name, count(*) AS employees, min(days) AS min_days, max(days) AS max_days,
       avg(days) AS mean_days, CAST(median(days) AS DOUBLE) AS median_days
FROM c GROUP BY 1
