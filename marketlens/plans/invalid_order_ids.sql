-- Distinct orders breaking at least one milestone-order rule.
SELECT DISTINCT order_id FROM shop_orders
WHERE order_approved_at < order_purchase_timestamp
   OR order_delivered_carrier_date < order_approved_at
   OR order_delivered_customer_date < order_delivered_carrier_date
   OR order_delivered_customer_date < order_purchase_timestamp
