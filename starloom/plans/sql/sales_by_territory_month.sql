-- Monthly orders and revenue per territory, online versus reseller, over current orders.
WITH o AS (SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1)
SELECT territory_id, CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS order_month, online_order_flag, count(*) AS orders,
       CAST(sum(sub_total) AS DECIMAL(29,4)) AS sub_total, CAST(sum(total_due) AS DECIMAL(29,4)) AS total_due
FROM o GROUP BY 1, 2, 3
