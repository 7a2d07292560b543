-- Leave balances and salaried share of current staff per department.
WITH c AS (
  SELECT DISTINCT d.name AS department_name, e.business_entity_id, e.vacation_hours, e.sick_leave_hours,
         e.salaried_flag
  FROM dept_history h
  JOIN department d ON d.department_id = h.department_id
  JOIN employee e ON e.business_entity_id = h.business_entity_id
  WHERE h.end_date IS NULL
)
SELECT department_name, count(*) AS employees, avg(vacation_hours) AS avg_vacation_hours,
       avg(sick_leave_hours) AS avg_sick_leave_hours, avg(CAST(salaried_flag AS DOUBLE)) AS salaried_share
FROM c GROUP BY 1
