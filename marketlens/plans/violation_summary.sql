-- Orders breaking each milestone-order rule, largest first.
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp, order_approved_at,
                  order_delivered_carrier_date, order_delivered_customer_date FROM shop_orders),
v AS (
  SELECT 'T1' AS violation_code, 'approved_at < purchase_timestamp' AS violation_desc FROM o WHERE order_approved_at < order_purchase_timestamp
  UNION ALL SELECT 'T2', 'carrier_date < approved_at' FROM o WHERE order_delivered_carrier_date < order_approved_at
  UNION ALL SELECT 'T3', 'customer_date < carrier_date' FROM o WHERE order_delivered_customer_date < order_delivered_carrier_date
  UNION ALL SELECT 'T4', 'customer_date < purchase_timestamp' FROM o WHERE order_delivered_customer_date < order_purchase_timestamp
)
SELECT violation_code, violation_desc, count(*) AS violation_count
FROM v GROUP BY violation_code, violation_desc
ORDER BY violation_count DESC, violation_code
