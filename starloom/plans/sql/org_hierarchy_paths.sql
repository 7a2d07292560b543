-- Level and direct manager of each placed employee from the slash path.
WITH p AS (
  SELECT business_entity_id, org_node,
         CAST(len(list_filter(string_split(org_node, '/'), lambda x: x <> '')) AS INTEGER) AS org_level
  FROM employee WHERE org_node IS NOT NULL
), q AS (
  SELECT *, CASE WHEN org_level = 0 THEN NULL ELSE regexp_replace(org_node, '[^/]+/$', '') END AS parent FROM p
)
SELECT q.business_entity_id, q.org_node, q.org_level,
       (SELECT min(e.business_entity_id) FROM employee e WHERE e.org_node = q.parent) AS manager_id
FROM q
