-- One row: orders breaking each rule and the earlier-than-purchase diagnostic.
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp, order_approved_at,
                  order_delivered_carrier_date, order_delivered_customer_date FROM shop_orders)
SELECT count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS t1,
       count(*) FILTER (WHERE order_delivered_carrier_date < order_approved_at) AS t2,
       count(*) FILTER (WHERE order_delivered_customer_date < order_delivered_carrier_date) AS t3,
       count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) AS t4,
       count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp
                          OR order_delivered_carrier_date < order_purchase_timestamp
                          OR order_delivered_customer_date < order_purchase_timestamp) AS earlier_than_purchase
FROM o
