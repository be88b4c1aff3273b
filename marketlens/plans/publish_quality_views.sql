-- Rows of each published quality view.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
f AS (SELECT *, coalesce(order_approved_at < order_purchase_timestamp, false)
                OR coalesce(order_delivered_carrier_date < order_approved_at, false)
                OR coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)
                OR coalesce(order_delivered_customer_date < order_purchase_timestamp, false) AS bad FROM o),
v AS (SELECT * FROM f WHERE NOT bad),
viol AS (
  SELECT order_id, 'T1' AS code FROM o WHERE order_approved_at < order_purchase_timestamp
  UNION ALL SELECT order_id, 'T2' FROM o WHERE order_delivered_carrier_date < order_approved_at
  UNION ALL SELECT order_id, 'T3' FROM o WHERE order_delivered_customer_date < order_delivered_carrier_date
  UNION ALL SELECT order_id, 'T4' FROM o WHERE order_delivered_customer_date < order_purchase_timestamp
)
SELECT 'invalid_orders_time_logic' AS view_name, count(*) AS rows FROM viol
UNION ALL SELECT 'invalid_orders_ids', count(*) FROM f WHERE bad
UNION ALL SELECT 'invalid_orders_summary', count(DISTINCT code) FROM viol
UNION ALL SELECT 'valid_orders', count(*) FROM v
UNION ALL SELECT 'order_items_valid', count(*) FROM order_items WHERE order_id IN (SELECT order_id FROM v)
UNION ALL SELECT 'payments_valid', count(*) FROM order_payments WHERE order_id IN (SELECT order_id FROM v)
UNION ALL SELECT 'orders_repaired', count(*) FROM o
UNION ALL SELECT 'orders_quality_snapshot', 1
