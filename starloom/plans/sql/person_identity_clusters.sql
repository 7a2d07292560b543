-- Identity clusters through shared e-mails or phones, by transitive closure.
WITH RECURSIVE links AS (
  SELECT business_entity_id AS member, 'e:' || lower(regexp_replace(e, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS token
  FROM (SELECT business_entity_id, unnest(email_addresses) AS e FROM person) WHERE e IS NOT NULL
  UNION
  SELECT business_entity_id, 'p:' || ph.number
  FROM (SELECT business_entity_id, unnest(phones) AS ph FROM person) WHERE ph.number IS NOT NULL
), edges AS (
  SELECT DISTINCT a.member AS src, b.member AS dst FROM links a JOIN links b ON a.token = b.token
), reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS business_entity_id, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size
FROM reach GROUP BY src HAVING count(DISTINCT dst) >= 2
