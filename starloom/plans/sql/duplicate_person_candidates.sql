-- Pairs of persons with equal normalised names sharing a normalised e-mail.
WITH k AS (
  SELECT DISTINCT business_entity_id,
         lower(trim(regexp_replace(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), '[\s\p{Z}\x{85}]+', ' ', 'g'))) AS name,
         lower(regexp_replace(e, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS email
  FROM (SELECT *, unnest(email_addresses) AS e FROM person) WHERE e IS NOT NULL
)
SELECT a.business_entity_id AS person_id_a, b.business_entity_id AS person_id_b, min(a.email) AS matched_email
FROM k a JOIN k b ON a.name = b.name AND a.email = b.email AND a.business_entity_id < b.business_entity_id
GROUP BY 1, 2
