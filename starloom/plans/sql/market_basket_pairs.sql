-- Product pairs in at least 0.1% of baskets, by self-join of baskets.
WITH b AS (SELECT DISTINCT sales_order_id, product_id FROM order_detail),
n AS (SELECT count(DISTINCT sales_order_id) AS n FROM b),
c AS (SELECT product_id, count(*) AS cnt FROM b GROUP BY 1),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.sales_order_id = y.sales_order_id AND x.product_id < y.product_id
  GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, orders_together / n.n AS support,
       orders_together / ca.cnt AS confidence_a_to_b, orders_together / cb.cnt AS confidence_b_to_a,
       orders_together * n.n / (ca.cnt * cb.cnt) AS lift
FROM p JOIN c ca ON ca.product_id = p.product_a JOIN c cb ON cb.product_id = p.product_b CROSS JOIN n
WHERE orders_together * 1000 >= n.n
