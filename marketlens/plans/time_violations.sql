-- Every broken milestone-order rule, one row per order and rule.
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp, order_approved_at,
                  order_delivered_carrier_date, order_delivered_customer_date FROM shop_orders)
SELECT order_id, 'T1' AS violation_code, 'approved_at < purchase_timestamp' AS violation_desc,
       order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date
FROM o WHERE order_approved_at < order_purchase_timestamp
UNION ALL
SELECT order_id, 'T2', 'carrier_date < approved_at', order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date
FROM o WHERE order_delivered_carrier_date < order_approved_at
UNION ALL
SELECT order_id, 'T3', 'customer_date < carrier_date', order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date
FROM o WHERE order_delivered_customer_date < order_delivered_carrier_date
UNION ALL
SELECT order_id, 'T4', 'customer_date < purchase_timestamp', order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date
FROM o WHERE order_delivered_customer_date < order_purchase_timestamp
