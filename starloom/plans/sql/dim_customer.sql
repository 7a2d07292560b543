-- Customer dimension: customer x address x e-mail x phone x current order.
WITH o AS (
  SELECT * FROM order_header
  QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1
), pe AS (
  SELECT business_entity_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
         unnest(email_addresses) AS email, phones
  FROM person
), pp AS (
  SELECT business_entity_id, customer_name, email, unnest(phones) AS ph FROM pe
)
SELECT c.customer_id, pp.customer_name, c.territory_id, CAST(NULL AS BIGINT) AS sales_person_id,
       c.account_number, o.sales_order_id, CAST(o.total_due AS DECIMAL(18,2)) AS total_due, a.address_id,
       pp.email AS customer_email_address, pp.ph.number AS phone_number
FROM sales_customer c
JOIN person_address a ON a.business_entity_id = c.customer_id
JOIN pp ON pp.business_entity_id = c.customer_id
JOIN o ON o.customer_id = c.customer_id
