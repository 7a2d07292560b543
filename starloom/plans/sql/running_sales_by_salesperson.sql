-- Monthly sales per salesperson with a running total.
WITH o AS (SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1), m AS (
  SELECT sales_person_id, CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS order_month, sum(sub_total) AS month_sales
  FROM o WHERE sales_person_id IS NOT NULL GROUP BY 1, 2
)
SELECT sales_person_id, order_month, CAST(month_sales AS DECIMAL(29,4)) AS month_sales,
       CAST(sum(month_sales) OVER (PARTITION BY sales_person_id ORDER BY order_month) AS DECIMAL(38,4)) AS running_sales
FROM m
