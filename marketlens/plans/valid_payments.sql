-- Payments of valid orders, whatever the order status.
SELECT p.* FROM order_payments p
WHERE p.order_id IN (
  SELECT order_id FROM shop_orders
  WHERE NOT coalesce(order_approved_at < order_purchase_timestamp, false)
    AND NOT coalesce(order_delivered_carrier_date < order_approved_at, false)
    AND NOT coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)
    AND NOT coalesce(order_delivered_customer_date < order_purchase_timestamp, false))
