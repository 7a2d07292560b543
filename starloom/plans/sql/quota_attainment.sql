-- Sales inside each quota period against the quota (naive range join over orders).
WITH q AS (
  SELECT business_entity_id, quota_date, arg_max(sales_quota, modified_date) AS sales_quota
  FROM sales_quota_history GROUP BY 1, 2
), p AS (
  SELECT business_entity_id AS sales_person_id, quota_date, sales_quota,
         coalesce(lead(quota_date) OVER (PARTITION BY business_entity_id ORDER BY quota_date),
                  CAST(quota_date + INTERVAL 3 MONTH AS DATE)) AS period_end
  FROM q
), o AS (SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1)
SELECT p.sales_person_id, p.quota_date, p.period_end, p.sales_quota,
       CAST(coalesce(sum(o.sub_total), 0) AS DECIMAL(29,4)) AS sales,
       CASE WHEN p.sales_quota = 0 THEN NULL
            ELSE CAST(coalesce(sum(o.sub_total), 0) AS DOUBLE) / CAST(p.sales_quota AS DOUBLE) END AS attainment
FROM p LEFT JOIN o ON o.sales_person_id = p.sales_person_id
  AND CAST(o.order_date AS DATE) >= p.quota_date AND CAST(o.order_date AS DATE) < p.period_end
GROUP BY 1, 2, 3, 4
