-- Yearly quota, sales, attainment, commission and rank of every salesperson.
WITH q AS (
  SELECT business_entity_id, quota_date, arg_max(sales_quota, modified_date) AS sales_quota
  FROM sales_quota_history GROUP BY 1, 2
), qy AS (
  SELECT business_entity_id AS sales_person_id, CAST(year(quota_date) AS INTEGER) AS year,
         CAST(sum(sales_quota) AS DECIMAL(29,4)) AS yearly_quota
  FROM q GROUP BY 1, 2
), o AS (SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1), sy AS (
  SELECT sales_person_id, CAST(year(CAST(order_date AS DATE)) AS INTEGER) AS year,
         CAST(sum(sub_total) AS DECIMAL(29,4)) AS sales, count(*) AS orders
  FROM o WHERE sales_person_id IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT coalesce(qy.sales_person_id, sy.sales_person_id) AS sales_person_id, coalesce(qy.year, sy.year) AS year,
         qy.yearly_quota, coalesce(sy.sales, 0) AS sales, coalesce(sy.orders, 0) AS orders
  FROM qy FULL JOIN sy ON qy.sales_person_id = sy.sales_person_id AND qy.year = sy.year
)
SELECT r.sales_person_id, r.year, r.yearly_quota, CAST(r.sales AS DECIMAL(29,4)) AS sales, r.orders,
       CASE WHEN r.yearly_quota IS NULL OR r.yearly_quota = 0 THEN NULL
            ELSE CAST(r.sales AS DOUBLE) / CAST(r.yearly_quota AS DOUBLE) END AS attainment,
       CAST(round(CAST(r.sales AS DECIMAL(27,4)) * sp.commission_pct, 2) AS DECIMAL(38,2)) AS commission,
       CAST(rank() OVER (PARTITION BY r.year ORDER BY r.sales DESC) AS INTEGER) AS sales_rank
FROM r JOIN sales_person sp ON sp.business_entity_id = r.sales_person_id
