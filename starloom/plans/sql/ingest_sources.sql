-- Rows stored per source table: every delivered row, untouched.
SELECT 'department' AS table_name, count(*) AS row_count FROM department
UNION ALL
SELECT 'employee' AS table_name, count(*) AS row_count FROM employee
UNION ALL
SELECT 'dept_history' AS table_name, count(*) AS row_count FROM dept_history
UNION ALL
SELECT 'person' AS table_name, count(*) AS row_count FROM person
UNION ALL
SELECT 'person_address' AS table_name, count(*) AS row_count FROM person_address
UNION ALL
SELECT 'sales_person' AS table_name, count(*) AS row_count FROM sales_person
UNION ALL
SELECT 'sales_quota_history' AS table_name, count(*) AS row_count FROM sales_quota_history
UNION ALL
SELECT 'sales_customer' AS table_name, count(*) AS row_count FROM sales_customer
UNION ALL
SELECT 'order_header' AS table_name, count(*) AS row_count FROM order_header
UNION ALL
SELECT 'order_detail' AS table_name, count(*) AS row_count FROM order_detail
UNION ALL
SELECT 'product' AS table_name, count(*) AS row_count FROM product
UNION ALL
SELECT 'product_subcategory' AS table_name, count(*) AS row_count FROM product_subcategory
