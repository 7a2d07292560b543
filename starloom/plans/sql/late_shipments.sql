-- Share of shipped current orders that left after their due date, per ship method and month.
WITH o AS (SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1)
SELECT ship_method_id, CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS order_month, count(*) AS shipped_orders,
       count(*) FILTER (WHERE ship_date > due_date) AS late_orders,
       CAST(count(*) FILTER (WHERE ship_date > due_date) AS DOUBLE) / count(*) AS late_share
FROM o WHERE ship_date IS NOT NULL GROUP BY 1, 2
