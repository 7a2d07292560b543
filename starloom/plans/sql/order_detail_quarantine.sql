-- Valid order lines once: positive quantity, non-negative price, discount in [0, 1), known order.
SELECT DISTINCT * FROM order_detail
WHERE order_qty > 0 AND unit_price >= 0 AND unit_price_discount >= 0 AND unit_price_discount < 1
  AND sales_order_id IN (SELECT sales_order_id FROM order_header)
