-- Employees assigned to each department on every month end 2010-01 .. 2014-12, zeros included.
WITH m AS (
  SELECT last_day(CAST(DATE '2010-01-01' + to_months(CAST(i AS INTEGER)) AS DATE)) AS month_end
  FROM range(0, 60) t(i)
), h AS (
  SELECT * FROM dept_history WHERE end_date IS NULL OR end_date >= start_date
)
SELECT d.department_id, m.month_end, count(DISTINCT h.business_entity_id) AS headcount
FROM department d
CROSS JOIN m
LEFT JOIN h ON h.department_id = d.department_id AND h.start_date <= m.month_end
            AND (h.end_date IS NULL OR h.end_date >= m.month_end)
GROUP BY 1, 2
