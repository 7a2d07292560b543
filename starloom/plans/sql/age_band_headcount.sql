-- Current headcount by department, gender and age band on 2014-12-31.
WITH c AS (
  SELECT d.name AS department_name, e.business_entity_id, upper(trim(e.gender)) AS gender,
         2014 - year(e.birth_date)
           - CASE WHEN month(e.birth_date) > 12 OR (month(e.birth_date) = 12 AND day(e.birth_date) > 31) THEN 1 ELSE 0 END AS age
  FROM dept_history h
  JOIN department d ON d.department_id = h.department_id
  JOIN employee e ON e.business_entity_id = h.business_entity_id
  WHERE h.end_date IS NULL
)
SELECT department_name, gender,
       CASE WHEN age >= 55 THEN '55 and over' WHEN age >= 45 THEN '45-54' WHEN age >= 35 THEN '35-44'
            WHEN age >= 25 THEN '25-34' ELSE 'under 25' END AS age_band,
       count(DISTINCT business_entity_id) AS headcount
FROM c GROUP BY 1, 2, 3
