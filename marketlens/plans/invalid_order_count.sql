-- One row: the number of distinct invalid orders.
SELECT count(DISTINCT order_id) AS invalid_orders FROM shop_orders
WHERE order_approved_at < order_purchase_timestamp
   OR order_delivered_carrier_date < order_approved_at
   OR order_delivered_customer_date < order_delivered_carrier_date
   OR order_delivered_customer_date < order_purchase_timestamp
