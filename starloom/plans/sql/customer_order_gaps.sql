-- Order rhythm per customer with at least two current orders.
WITH o AS (SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1), d AS (
  SELECT customer_id, CAST(order_date AS DATE) AS day FROM o
), g AS (
  SELECT customer_id, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM d
), m AS (SELECT customer_id, max(gap) AS max_gap FROM g GROUP BY 1)
SELECT d.customer_id, count(*) AS orders, min(day) AS first_order_date, max(day) AS last_order_date,
       CAST(max(day) - min(day) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(any_value(m.max_gap) AS INTEGER) AS max_gap_days
FROM d JOIN m ON m.customer_id = d.customer_id
GROUP BY d.customer_id HAVING count(*) >= 2
