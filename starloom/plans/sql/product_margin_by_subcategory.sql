-- Revenue, cost and margin of sold products per subcategory.
WITH l AS (
  SELECT DISTINCT * FROM order_detail WHERE sales_order_id IN (SELECT sales_order_id FROM order_header)
), x AS (
  SELECT s.product_subcategory_id, s.name, round(CAST(CAST(order_qty AS DECIMAL(10,0)) * unit_price AS DECIMAL(29,4)) * CAST(1 - unit_price_discount AS DECIMAL(8,4)), 4) AS amount, CAST(order_qty AS DECIMAL(18,0)) * p.standard_cost AS cost
  FROM l JOIN product p ON p.product_id = l.product_id
  JOIN product_subcategory s ON s.product_subcategory_id = p.product_subcategory_id
)
SELECT product_subcategory_id, name AS product_subcategory, CAST(sum(amount) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(cost) AS DECIMAL(38,4)) AS cost, CAST(sum(amount) - sum(cost) AS DECIMAL(38,4)) AS margin,
       CASE WHEN sum(amount) = 0 THEN NULL
            ELSE CAST(sum(amount) - sum(cost) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) END AS margin_pct
FROM x GROUP BY 1, 2
