-- Product sales: one row per product and current order, quantities summed.
WITH l AS (
  SELECT sales_order_id, product_id, CAST(sum(order_qty) AS INTEGER) AS order_qty
  FROM (SELECT DISTINCT * FROM order_detail) GROUP BY 1, 2
), o AS (
  SELECT * FROM order_header
  QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1
)
SELECT p.product_id, p.name AS product_name, p.standard_cost, p.list_price, l.sales_order_id, l.order_qty,
       s.name AS product_subcategory, s.category_name AS product_category,
       CAST(o.online_order_flag AS INTEGER) AS online_order_flag
FROM product p
JOIN product_subcategory s ON s.product_subcategory_id = p.product_subcategory_id
JOIN l ON l.product_id = p.product_id
JOIN o ON o.sales_order_id = l.sales_order_id
WHERE s.category_name IS NOT NULL
