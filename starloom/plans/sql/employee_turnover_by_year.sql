-- Per department and year of the history: assigned on 1 January, joiners, leavers and leaver rate.
WITH h AS (
  SELECT * FROM dept_history WHERE end_date IS NULL OR end_date >= start_date
), r AS (
  SELECT min(year(start_date)) AS first, max(greatest(year(start_date), year(end_date))) AS last FROM h
), y AS (
  SELECT d.department_id, d.name AS department_name, CAST(yr AS INTEGER) AS year
  FROM department d, (SELECT unnest(range(first, last + 1)) AS yr FROM r)
), c AS (
  SELECT y.department_id, y.year,
         (SELECT count(DISTINCT h.business_entity_id) FROM h
          WHERE h.department_id = y.department_id AND h.start_date <= make_date(y.year, 1, 1)
            AND (h.end_date IS NULL OR h.end_date >= make_date(y.year, 1, 1))) AS headcount_start,
         (SELECT count(DISTINCT h.business_entity_id) FROM h
          WHERE h.department_id = y.department_id AND year(h.start_date) = y.year) AS joiners,
         (SELECT count(DISTINCT h.business_entity_id) FROM h
          WHERE h.department_id = y.department_id AND year(h.end_date) = y.year) AS leavers
  FROM y
)
SELECT y.department_id, y.department_name, y.year, c.headcount_start, c.joiners, c.leavers,
       CASE WHEN c.headcount_start = 0 THEN NULL ELSE CAST(c.leavers AS DOUBLE) / c.headcount_start END AS leaver_rate
FROM y JOIN c ON c.department_id = y.department_id AND c.year = y.year
