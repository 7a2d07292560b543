-- Training dimension: one invented training per assignment, numbered by employee.
WITH r AS (
  SELECT h.business_entity_id, h.department_id, d.name AS department_name
  FROM dept_history h
  JOIN employee e ON e.business_entity_id = h.business_entity_id
  JOIN department d ON d.department_id = h.department_id
), n AS (
  SELECT row_number() OVER (ORDER BY business_entity_id, department_id) AS training_id, * FROM r
)
SELECT training_id, 'Training ' || CAST(training_id AS VARCHAR) AS training_name, department_id,
       department_name AS training_category,
       'Location ' || CAST(department_id AS VARCHAR) AS training_location,
       CAST(20 + department_id % 10 AS INTEGER) AS training_duration
FROM n
