-- Every order with monotonic repaired milestone times.
SELECT order_id, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
       CASE WHEN order_approved_at IS NOT NULL THEN greatest(order_purchase_timestamp, order_approved_at) END AS approved_fixed,
       CASE WHEN order_delivered_carrier_date IS NOT NULL
            THEN greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date) END AS carrier_fixed,
       CASE WHEN order_delivered_customer_date IS NOT NULL
            THEN greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date) END AS customer_fixed
FROM (SELECT DISTINCT order_id, order_purchase_timestamp, order_approved_at,
             order_delivered_carrier_date, order_delivered_customer_date FROM shop_orders)
