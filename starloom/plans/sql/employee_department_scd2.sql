-- Versioned assignment rows with validity dates and a dense key.
WITH s AS (
  SELECT DISTINCT business_entity_id, department_id, shift_id, start_date, end_date
  FROM dept_history WHERE end_date IS NULL OR end_date >= start_date
)
SELECT row_number() OVER (ORDER BY s.business_entity_id, s.start_date, s.department_id) AS assignment_key,
       s.business_entity_id, s.department_id, d.name AS department_name, CAST(s.shift_id AS INTEGER) AS shift_id,
       s.start_date AS valid_from, s.end_date AS valid_to, s.end_date IS NULL AS is_current
FROM s LEFT JOIN department d ON d.department_id = s.department_id
