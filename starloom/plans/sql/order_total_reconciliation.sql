-- Current orders whose sub_total differs from the sum of their distinct lines.
WITH o AS (SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1), l AS (
  SELECT sales_order_id, sum(round(CAST(CAST(order_qty AS DECIMAL(10,0)) * unit_price AS DECIMAL(29,4)) * CAST(1 - unit_price_discount AS DECIMAL(8,4)), 4)) AS line_total FROM (SELECT DISTINCT * FROM order_detail) GROUP BY 1
)
SELECT o.sales_order_id, o.sub_total, CAST(coalesce(l.line_total, 0) AS DECIMAL(38,4)) AS line_total,
       CAST(o.sub_total - coalesce(l.line_total, 0) AS DECIMAL(38,4)) AS difference
FROM o LEFT JOIN l ON l.sales_order_id = o.sales_order_id
WHERE o.sub_total <> coalesce(l.line_total, 0)
