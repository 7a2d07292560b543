-- Yearly sales per territory with the previous year and growth.
WITH o AS (SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1), y AS (
  SELECT territory_id, CAST(year(CAST(order_date AS DATE)) AS INTEGER) AS order_year, sum(sub_total) AS sales FROM o GROUP BY 1, 2
)
SELECT a.territory_id, a.order_year, CAST(a.sales AS DECIMAL(29,4)) AS sales, CAST(b.sales AS DECIMAL(29,4)) AS prior_sales,
       CASE WHEN b.sales IS NULL OR b.sales = 0 THEN NULL
            ELSE CAST(a.sales - b.sales AS DOUBLE) / CAST(b.sales AS DOUBLE) END AS growth
FROM y a LEFT JOIN y b ON b.territory_id = a.territory_id AND b.order_year = a.order_year - 1
