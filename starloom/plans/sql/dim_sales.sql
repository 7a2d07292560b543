-- Salesperson dimension: every salesperson, each quota, all-time order total.
WITH q AS (
  SELECT business_entity_id, quota_date, arg_max(sales_quota, modified_date) AS sales_quota
  FROM sales_quota_history GROUP BY 1, 2
), o AS (
  SELECT * FROM order_header
  QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1
)
SELECT sp.business_entity_id AS sales_person_id, CAST(q.sales_quota AS DECIMAL(18,2)) AS quota, q.quota_date,
       CAST(sp.commission_pct AS DECIMAL(18,2)) AS commission_pct,
       CAST(sp.sales_last_year AS DECIMAL(18,2)) AS sales_last_year,
       CAST(sum(o.total_due) AS DECIMAL(18,2)) AS current_total_sales
FROM sales_person sp
LEFT JOIN q ON q.business_entity_id = sp.business_entity_id
LEFT JOIN o ON o.sales_person_id = sp.business_entity_id
GROUP BY sp.business_entity_id, q.sales_quota, q.quota_date, sp.commission_pct, sp.sales_last_year
