-- The five best-selling products by revenue in each category.
WITH l AS (
  SELECT DISTINCT * FROM order_detail WHERE sales_order_id IN (SELECT sales_order_id FROM order_header)
), r AS (
  SELECT product_id, sum(round(CAST(CAST(order_qty AS DECIMAL(10,0)) * unit_price AS DECIMAL(29,4)) * CAST(1 - unit_price_discount AS DECIMAL(8,4)), 4)) AS revenue FROM l GROUP BY 1
), p AS (
  SELECT p.product_id, p.name AS product_name, s.category_name AS product_category
  FROM product p JOIN product_subcategory s ON s.product_subcategory_id = p.product_subcategory_id
  WHERE s.category_name IS NOT NULL
), x AS (
  SELECT p.*, r.revenue, row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, p.product_id) AS rn
  FROM r JOIN p ON p.product_id = r.product_id
)
SELECT product_category, CAST(rn AS INTEGER) AS product_rank, product_id, product_name,
       CAST(revenue AS DECIMAL(38,4)) AS revenue
FROM x WHERE rn <= 5
