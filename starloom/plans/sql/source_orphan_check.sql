-- Orphan rows and values per reference between source tables.
SELECT 'dept_history' AS child_table, 'department_id' AS child_column, 'department' AS parent_table,
  count(*) AS orphan_rows, count(DISTINCT x.department_id) AS orphan_values
FROM dept_history x WHERE x.department_id IS NOT NULL AND x.department_id NOT IN (SELECT department_id FROM department WHERE department_id IS NOT NULL)
UNION ALL
SELECT 'dept_history' AS child_table, 'business_entity_id' AS child_column, 'employee' AS parent_table,
  count(*) AS orphan_rows, count(DISTINCT x.business_entity_id) AS orphan_values
FROM dept_history x WHERE x.business_entity_id IS NOT NULL AND x.business_entity_id NOT IN (SELECT business_entity_id FROM employee WHERE business_entity_id IS NOT NULL)
UNION ALL
SELECT 'employee' AS child_table, 'business_entity_id' AS child_column, 'person' AS parent_table,
  count(*) AS orphan_rows, count(DISTINCT x.business_entity_id) AS orphan_values
FROM employee x WHERE x.business_entity_id IS NOT NULL AND x.business_entity_id NOT IN (SELECT business_entity_id FROM person WHERE business_entity_id IS NOT NULL)
UNION ALL
SELECT 'sales_person' AS child_table, 'business_entity_id' AS child_column, 'employee' AS parent_table,
  count(*) AS orphan_rows, count(DISTINCT x.business_entity_id) AS orphan_values
FROM sales_person x WHERE x.business_entity_id IS NOT NULL AND x.business_entity_id NOT IN (SELECT business_entity_id FROM employee WHERE business_entity_id IS NOT NULL)
UNION ALL
SELECT 'sales_quota_history' AS child_table, 'business_entity_id' AS child_column, 'sales_person' AS parent_table,
  count(*) AS orphan_rows, count(DISTINCT x.business_entity_id) AS orphan_values
FROM sales_quota_history x WHERE x.business_entity_id IS NOT NULL AND x.business_entity_id NOT IN (SELECT business_entity_id FROM sales_person WHERE business_entity_id IS NOT NULL)
UNION ALL
SELECT 'sales_customer' AS child_table, 'person_id' AS child_column, 'person' AS parent_table,
  count(*) AS orphan_rows, count(DISTINCT x.person_id) AS orphan_values
FROM sales_customer x WHERE x.person_id IS NOT NULL AND x.person_id NOT IN (SELECT business_entity_id FROM person WHERE business_entity_id IS NOT NULL)
UNION ALL
SELECT 'order_header' AS child_table, 'customer_id' AS child_column, 'sales_customer' AS parent_table,
  count(*) AS orphan_rows, count(DISTINCT x.customer_id) AS orphan_values
FROM order_header x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM sales_customer WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_header' AS child_table, 'sales_person_id' AS child_column, 'sales_person' AS parent_table,
  count(*) AS orphan_rows, count(DISTINCT x.sales_person_id) AS orphan_values
FROM order_header x WHERE x.sales_person_id IS NOT NULL AND x.sales_person_id NOT IN (SELECT business_entity_id FROM sales_person WHERE business_entity_id IS NOT NULL)
UNION ALL
SELECT 'order_detail' AS child_table, 'sales_order_id' AS child_column, 'order_header' AS parent_table,
  count(*) AS orphan_rows, count(DISTINCT x.sales_order_id) AS orphan_values
FROM order_detail x WHERE x.sales_order_id IS NOT NULL AND x.sales_order_id NOT IN (SELECT sales_order_id FROM order_header WHERE sales_order_id IS NOT NULL)
UNION ALL
SELECT 'order_detail' AS child_table, 'product_id' AS child_column, 'product' AS parent_table,
  count(*) AS orphan_rows, count(DISTINCT x.product_id) AS orphan_values
FROM order_detail x WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'product' AS child_table, 'product_subcategory_id' AS child_column, 'product_subcategory' AS parent_table,
  count(*) AS orphan_rows, count(DISTINCT x.product_subcategory_id) AS orphan_values
FROM product x WHERE x.product_subcategory_id IS NOT NULL AND x.product_subcategory_id NOT IN (SELECT product_subcategory_id FROM product_subcategory WHERE product_subcategory_id IS NOT NULL)
