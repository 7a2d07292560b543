-- Direct and total reports of every employee heading part of the org chart (naive prefix join).
WITH p AS (SELECT business_entity_id, org_node FROM employee WHERE org_node IS NOT NULL)
SELECT a.business_entity_id, a.org_node,
       count(*) FILTER (WHERE len(list_filter(string_split(b.org_node, '/'), lambda x: x <> ''))
                            = len(list_filter(string_split(a.org_node, '/'), lambda x: x <> '')) + 1) AS direct_reports,
       count(*) AS all_reports
FROM p a JOIN p b ON starts_with(b.org_node, a.org_node) AND length(b.org_node) > length(a.org_node)
GROUP BY 1, 2
