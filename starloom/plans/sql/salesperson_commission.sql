-- Commission per salesperson and year.
WITH o AS (SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1), y AS (
  SELECT sales_person_id, CAST(year(CAST(order_date AS DATE)) AS INTEGER) AS order_year, sum(sub_total) AS sales
  FROM o WHERE sales_person_id IS NOT NULL GROUP BY 1, 2
)
SELECT y.sales_person_id, y.order_year, CAST(y.sales AS DECIMAL(29,4)) AS sales, sp.commission_pct,
       CAST(round(CAST(y.sales AS DECIMAL(27,4)) * sp.commission_pct, 2) AS DECIMAL(38,2)) AS commission
FROM y JOIN sales_person sp ON sp.business_entity_id = y.sales_person_id
