-- One row: orders whose repaired times still break a rule.
WITH r AS (
  SELECT order_purchase_timestamp AS p,
         CASE WHEN order_approved_at IS NOT NULL THEN greatest(order_purchase_timestamp, order_approved_at) END AS a,
         CASE WHEN order_delivered_carrier_date IS NOT NULL
              THEN greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date) END AS c,
         CASE WHEN order_delivered_customer_date IS NOT NULL
              THEN greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date) END AS d
  FROM (SELECT DISTINCT order_id, order_purchase_timestamp, order_approved_at,
               order_delivered_carrier_date, order_delivered_customer_date FROM shop_orders)
)
SELECT count(*) FILTER (WHERE a < p OR c < a OR d < c OR d < p) AS still_bad_after_fix FROM r
