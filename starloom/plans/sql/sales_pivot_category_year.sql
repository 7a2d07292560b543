-- Line revenue by category and order year 2010-2015.
WITH o AS (SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1), l AS (SELECT DISTINCT * FROM order_detail), x AS (
  SELECT s.category_name AS product_category, year(CAST(o.order_date AS DATE)) AS y,
         round(CAST(CAST(l.order_qty AS DECIMAL(10,0)) * l.unit_price AS DECIMAL(29,4)) * CAST(1 - l.unit_price_discount AS DECIMAL(8,4)), 4) AS amount
  FROM l JOIN o ON o.sales_order_id = l.sales_order_id
  JOIN product p ON p.product_id = l.product_id
  JOIN product_subcategory s ON s.product_subcategory_id = p.product_subcategory_id
  WHERE s.category_name IS NOT NULL
)
SELECT product_category,
       CAST(sum(amount) FILTER (WHERE y = 2010) AS DECIMAL(38,4)) AS y2010,
       CAST(sum(amount) FILTER (WHERE y = 2011) AS DECIMAL(38,4)) AS y2011,
       CAST(sum(amount) FILTER (WHERE y = 2012) AS DECIMAL(38,4)) AS y2012,
       CAST(sum(amount) FILTER (WHERE y = 2013) AS DECIMAL(38,4)) AS y2013,
       CAST(sum(amount) FILTER (WHERE y = 2014) AS DECIMAL(38,4)) AS y2014,
       CAST(sum(amount) FILTER (WHERE y = 2015) AS DECIMAL(38,4)) AS y2015
FROM x GROUP BY 1
