-- Clean orders: one row per order with lead-time days, promised days and an on-time flag.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivered_delay_days,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), order_estimated_delivery_date) AS INTEGER) AS estimated_delay_days,
       CASE WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN NULL
            WHEN order_delivered_customer_date <= CAST(order_estimated_delivery_date + 1 AS TIMESTAMP) THEN 1 ELSE 0 END AS delivered_on_time
FROM (SELECT DISTINCT * FROM shop_orders)
