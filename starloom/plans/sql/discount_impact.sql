-- Volume and revenue given away per special offer.
WITH l AS (
  SELECT DISTINCT * FROM order_detail WHERE sales_order_id IN (SELECT sales_order_id FROM order_header)
)
SELECT special_offer_id, count(*) AS lines, CAST(sum(order_qty) AS BIGINT) AS units,
       CAST(sum(CAST(order_qty AS DECIMAL(18,0)) * unit_price) AS DECIMAL(38,4)) AS gross,
       CAST(sum(round(CAST(CAST(order_qty AS DECIMAL(10,0)) * unit_price AS DECIMAL(29,4)) * CAST(1 - unit_price_discount AS DECIMAL(8,4)), 4)) AS DECIMAL(38,4)) AS net,
       CAST(sum(CAST(order_qty AS DECIMAL(18,0)) * unit_price) - sum(round(CAST(CAST(order_qty AS DECIMAL(10,0)) * unit_price AS DECIMAL(29,4)) * CAST(1 - unit_price_discount AS DECIMAL(8,4)), 4)) AS DECIMAL(38,4)) AS discount
FROM l GROUP BY 1
