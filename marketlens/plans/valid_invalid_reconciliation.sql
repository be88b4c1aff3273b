-- One row reconciling total, invalid and valid orders.
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp, order_approved_at,
                  order_delivered_carrier_date, order_delivered_customer_date FROM shop_orders),
f AS (SELECT coalesce(order_approved_at < order_purchase_timestamp, false)
             OR coalesce(order_delivered_carrier_date < order_approved_at, false)
             OR coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)
             OR coalesce(order_delivered_customer_date < order_purchase_timestamp, false) AS bad FROM o)
SELECT count(*) AS total_orders, count(*) FILTER (WHERE bad) AS invalid_orders,
       count(*) FILTER (WHERE NOT bad) AS valid_orders,
       count(*) - count(*) FILTER (WHERE bad) - count(*) FILTER (WHERE NOT bad) AS diff_should_be_zero
FROM f
