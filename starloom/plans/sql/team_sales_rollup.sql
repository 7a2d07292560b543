-- Sales of each manager's whole team (self plus all descendants in the org chart).
WITH o AS (
  SELECT * FROM order_header
  QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1
), s AS (
  SELECT sales_person_id, sum(sub_total) AS sales FROM o WHERE sales_person_id IS NOT NULL GROUP BY 1
), p AS (SELECT business_entity_id, org_node FROM employee WHERE org_node IS NOT NULL),
t AS (
  SELECT a.business_entity_id AS manager_id, b.business_entity_id AS member
  FROM p a JOIN p b ON b.business_entity_id = a.business_entity_id
                    OR (starts_with(b.org_node, a.org_node) AND length(b.org_node) > length(a.org_node))
)
SELECT manager_id, count(*) AS team_size, CAST(coalesce(sum(s.sales), 0) AS DECIMAL(29,4)) AS team_sales
FROM t LEFT JOIN s ON s.sales_person_id = t.member
GROUP BY 1 HAVING count(*) >= 2
