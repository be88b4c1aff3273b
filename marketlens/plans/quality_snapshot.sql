-- One row: total, invalid and valid orders and the invalid ratio rounded half up to 4 places.
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp, order_approved_at,
                  order_delivered_carrier_date, order_delivered_customer_date FROM shop_orders),
c AS (
  SELECT count(*) AS total_orders,
         count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp
                            OR order_delivered_carrier_date < order_approved_at
                            OR order_delivered_customer_date < order_delivered_carrier_date
                            OR order_delivered_customer_date < order_purchase_timestamp) AS invalid_orders
  FROM o
)
SELECT total_orders, invalid_orders, total_orders - invalid_orders AS valid_orders,
       CAST(CASE WHEN total_orders = 0 THEN 0
                 ELSE CAST((2 * invalid_orders * 10000 + total_orders) // (2 * total_orders) AS DECIMAL(18,0)) / 10000 END
            AS DECIMAL(6,4)) AS invalid_ratio
FROM c
