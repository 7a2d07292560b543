-- Salespeople ranked by sales within territory and year.
WITH o AS (SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1), s AS (
  SELECT territory_id, CAST(year(CAST(order_date AS DATE)) AS INTEGER) AS order_year, sales_person_id, CAST(sum(sub_total) AS DECIMAL(29,4)) AS sales
  FROM o WHERE sales_person_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CAST(rank() OVER (PARTITION BY territory_id, order_year ORDER BY sales DESC) AS INTEGER) AS sales_rank FROM s
