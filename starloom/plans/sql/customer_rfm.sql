-- Recency, frequency, monetary value and 1-5 scores by rank among all customers.
WITH o AS (SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1), c AS (
  SELECT customer_id, max(CAST(order_date AS DATE)) AS last_order_date, count(*) AS frequency,
         CAST(sum(total_due) AS DECIMAL(29,4)) AS monetary
  FROM o GROUP BY 1
), r AS (
  SELECT *, CAST(DATE '2015-07-01' - last_order_date AS INTEGER) AS recency_days, count(*) OVER () AS n FROM c
)
SELECT customer_id, last_order_date, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM r
