-- Rows, null keys, repeated key values and exact repeated rows per source table.
SELECT 'department' AS table_name, (SELECT count(*) FROM department) AS rows,
  (SELECT count(*) FROM department WHERE department_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT department_id FROM department WHERE NOT (department_id IS NULL) GROUP BY department_id HAVING count(*) > 1)) AS repeated_key_values,
  (SELECT count(*) FROM department) - (SELECT count(*) FROM (SELECT DISTINCT * FROM department)) AS exact_repeat_rows
UNION ALL
SELECT 'employee' AS table_name, (SELECT count(*) FROM employee) AS rows,
  (SELECT count(*) FROM employee WHERE business_entity_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT business_entity_id FROM employee WHERE NOT (business_entity_id IS NULL) GROUP BY business_entity_id HAVING count(*) > 1)) AS repeated_key_values,
  (SELECT count(*) FROM employee) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employee)) AS exact_repeat_rows
UNION ALL
SELECT 'dept_history' AS table_name, (SELECT count(*) FROM dept_history) AS rows,
  (SELECT count(*) FROM dept_history WHERE business_entity_id IS NULL OR department_id IS NULL OR start_date IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT business_entity_id, department_id, start_date FROM dept_history WHERE NOT (business_entity_id IS NULL OR department_id IS NULL OR start_date IS NULL) GROUP BY business_entity_id, department_id, start_date HAVING count(*) > 1)) AS repeated_key_values,
  (SELECT count(*) FROM dept_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dept_history)) AS exact_repeat_rows
UNION ALL
SELECT 'person' AS table_name, (SELECT count(*) FROM person) AS rows,
  (SELECT count(*) FROM person WHERE business_entity_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT business_entity_id FROM person WHERE NOT (business_entity_id IS NULL) GROUP BY business_entity_id HAVING count(*) > 1)) AS repeated_key_values,
  (SELECT count(*) FROM person) - (SELECT count(*) FROM (SELECT DISTINCT * FROM person)) AS exact_repeat_rows
UNION ALL
SELECT 'person_address' AS table_name, (SELECT count(*) FROM person_address) AS rows,
  (SELECT count(*) FROM person_address WHERE business_entity_id IS NULL OR address_id IS NULL OR address_type IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT business_entity_id, address_id, address_type FROM person_address WHERE NOT (business_entity_id IS NULL OR address_id IS NULL OR address_type IS NULL) GROUP BY business_entity_id, address_id, address_type HAVING count(*) > 1)) AS repeated_key_values,
  (SELECT count(*) FROM person_address) - (SELECT count(*) FROM (SELECT DISTINCT * FROM person_address)) AS exact_repeat_rows
UNION ALL
SELECT 'sales_person' AS table_name, (SELECT count(*) FROM sales_person) AS rows,
  (SELECT count(*) FROM sales_person WHERE business_entity_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT business_entity_id FROM sales_person WHERE NOT (business_entity_id IS NULL) GROUP BY business_entity_id HAVING count(*) > 1)) AS repeated_key_values,
  (SELECT count(*) FROM sales_person) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_person)) AS exact_repeat_rows
UNION ALL
SELECT 'sales_quota_history' AS table_name, (SELECT count(*) FROM sales_quota_history) AS rows,
  (SELECT count(*) FROM sales_quota_history WHERE business_entity_id IS NULL OR quota_date IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT business_entity_id, quota_date FROM sales_quota_history WHERE NOT (business_entity_id IS NULL OR quota_date IS NULL) GROUP BY business_entity_id, quota_date HAVING count(*) > 1)) AS repeated_key_values,
  (SELECT count(*) FROM sales_quota_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_quota_history)) AS exact_repeat_rows
UNION ALL
SELECT 'sales_customer' AS table_name, (SELECT count(*) FROM sales_customer) AS rows,
  (SELECT count(*) FROM sales_customer WHERE customer_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT customer_id FROM sales_customer WHERE NOT (customer_id IS NULL) GROUP BY customer_id HAVING count(*) > 1)) AS repeated_key_values,
  (SELECT count(*) FROM sales_customer) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_customer)) AS exact_repeat_rows
UNION ALL
SELECT 'order_header' AS table_name, (SELECT count(*) FROM order_header) AS rows,
  (SELECT count(*) FROM order_header WHERE sales_order_id IS NULL OR revision_number IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT sales_order_id, revision_number FROM order_header WHERE NOT (sales_order_id IS NULL OR revision_number IS NULL) GROUP BY sales_order_id, revision_number HAVING count(*) > 1)) AS repeated_key_values,
  (SELECT count(*) FROM order_header) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_header)) AS exact_repeat_rows
UNION ALL
SELECT 'order_detail' AS table_name, (SELECT count(*) FROM order_detail) AS rows,
  (SELECT count(*) FROM order_detail WHERE sales_order_detail_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT sales_order_detail_id FROM order_detail WHERE NOT (sales_order_detail_id IS NULL) GROUP BY sales_order_detail_id HAVING count(*) > 1)) AS repeated_key_values,
  (SELECT count(*) FROM order_detail) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_detail)) AS exact_repeat_rows
UNION ALL
SELECT 'product' AS table_name, (SELECT count(*) FROM product) AS rows,
  (SELECT count(*) FROM product WHERE product_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT product_id FROM product WHERE NOT (product_id IS NULL) GROUP BY product_id HAVING count(*) > 1)) AS repeated_key_values,
  (SELECT count(*) FROM product) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product)) AS exact_repeat_rows
UNION ALL
SELECT 'product_subcategory' AS table_name, (SELECT count(*) FROM product_subcategory) AS rows,
  (SELECT count(*) FROM product_subcategory WHERE product_subcategory_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT product_subcategory_id FROM product_subcategory WHERE NOT (product_subcategory_id IS NULL) GROUP BY product_subcategory_id HAVING count(*) > 1)) AS repeated_key_values,
  (SELECT count(*) FROM product_subcategory) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_subcategory)) AS exact_repeat_rows
