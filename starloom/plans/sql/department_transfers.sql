-- Moves between departments per year from consecutive assignment rows.
WITH r AS (SELECT DISTINCT business_entity_id, department_id, start_date FROM dept_history),
p AS (
  SELECT department_id, start_date,
         lag(department_id) OVER (PARTITION BY business_entity_id ORDER BY start_date, department_id) AS prev
  FROM r
)
SELECT prev AS from_department_id, department_id AS to_department_id,
       CAST(year(start_date) AS INTEGER) AS transfer_year, count(*) AS transfers
FROM p WHERE prev IS NOT NULL AND prev <> department_id
GROUP BY 1, 2, 3
