-- Orders whose repaired milestone times differ from the originals.
WITH r AS (
  SELECT order_id, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
         CASE WHEN order_approved_at IS NOT NULL THEN greatest(order_purchase_timestamp, order_approved_at) END AS approved_fixed,
         CASE WHEN order_delivered_carrier_date IS NOT NULL
              THEN greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date) END AS carrier_fixed,
         CASE WHEN order_delivered_customer_date IS NOT NULL
              THEN greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date) END AS customer_fixed
  FROM (SELECT DISTINCT order_id, order_purchase_timestamp, order_approved_at,
               order_delivered_carrier_date, order_delivered_customer_date FROM shop_orders)
), m AS (
  SELECT order_id,
         CASE WHEN approved_fixed IS NOT DISTINCT FROM order_approved_at THEN 0 ELSE 1 END AS approved_moved,
         CASE WHEN carrier_fixed IS NOT DISTINCT FROM order_delivered_carrier_date THEN 0 ELSE 1 END AS carrier_moved,
         CASE WHEN customer_fixed IS NOT DISTINCT FROM order_delivered_customer_date THEN 0 ELSE 1 END AS customer_moved,
         CASE WHEN coalesce(order_approved_at < order_purchase_timestamp, false)
                OR coalesce(order_delivered_carrier_date < order_approved_at, false)
                OR coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)
                OR coalesce(order_delivered_customer_date < order_purchase_timestamp, false) THEN 0 ELSE 1 END AS is_valid
  FROM r
)
SELECT * FROM m WHERE approved_moved + carrier_moved + customer_moved > 0
