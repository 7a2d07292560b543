-- Customers by first-order month and how many order again in each later month.
WITH o AS (SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1), a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS month FROM o
), c AS (
  SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1
), s AS (
  SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1
)
SELECT c.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS months_since,
       count(*) AS active_customers, s.cohort_size
FROM a JOIN c ON c.customer_id = a.customer_id JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 4
