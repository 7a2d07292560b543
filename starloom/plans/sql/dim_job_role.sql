-- Job-role dimension: one row per title key and department, numbered by title.
WITH g AS (
  SELECT lower(rtrim(e.job_title)) AS title_key, h.department_id,
         min(e.job_title) AS job_title, count(*) AS employee_count
  FROM dept_history h
  JOIN employee e ON e.business_entity_id = h.business_entity_id
  JOIN department d ON d.department_id = h.department_id
  GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY title_key NULLS FIRST, department_id) AS job_role_id,
       department_id, job_title, employee_count
FROM g
