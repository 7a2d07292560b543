-- Customers missing a person, address, e-mail, phone or order.
WITH f AS (
  SELECT c.customer_id, p.business_entity_id IS NOT NULL AS has_person,
         EXISTS (SELECT 1 FROM person_address a WHERE a.business_entity_id = c.customer_id) AS has_address,
         coalesce(len(p.email_addresses) > 0, false) AS has_email,
         coalesce(len(p.phones) > 0, false) AS has_phone,
         EXISTS (SELECT 1 FROM order_header o WHERE o.customer_id = c.customer_id) AS has_order
  FROM sales_customer c LEFT JOIN person p ON p.business_entity_id = c.customer_id
)
SELECT * FROM f WHERE NOT (has_person AND has_address AND has_email AND has_phone AND has_order)
