-- Per buyer: delivered valid orders, repeater flag and gross sales.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
v AS (
  SELECT * FROM o
  WHERE NOT coalesce(order_approved_at < order_purchase_timestamp, false)
    AND NOT coalesce(order_delivered_carrier_date < order_approved_at, false)
    AND NOT coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)
    AND NOT coalesce(order_delivered_customer_date < order_purchase_timestamp, false)
),
r AS (
  SELECT *,
         CASE WHEN order_approved_at IS NOT NULL THEN greatest(order_purchase_timestamp, order_approved_at) END AS approved_fixed,
         CASE WHEN order_delivered_carrier_date IS NOT NULL
              THEN greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date) END AS carrier_fixed,
         CASE WHEN order_delivered_customer_date IS NOT NULL
              THEN greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date) END AS customer_fixed
  FROM v
),
f AS (
  SELECT *,
         CASE WHEN lower(strip_accents(rtrim(order_status))) = 'delivered' THEN 1 ELSE 0 END AS is_delivered,
         CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(customer_fixed AS DATE)) AS INTEGER) AS lead_time_days,
         CASE WHEN customer_fixed > CAST(order_estimated_delivery_date + 1 AS TIMESTAMP) THEN 1 ELSE 0 END AS late_flag
  FROM r
),
d AS (SELECT * FROM f WHERE is_delivered = 1),
lt AS (SELECT * FROM d WHERE customer_fixed IS NOT NULL),
po AS (SELECT order_id, sum(price + freight_value) AS g FROM order_items GROUP BY order_id),
rows AS (SELECT d.order_id, c.customer_unique_id, po.g FROM d
         LEFT JOIN po ON po.order_id = d.order_id
         LEFT JOIN shop_customers c ON c.customer_id = d.customer_id)
SELECT customer_unique_id, count(*) AS orders_count, CASE WHEN count(*) >= 2 THEN 1 ELSE 0 END AS is_repeater,
       CAST(coalesce(sum(g), 0) AS DECIMAL(23,2)) AS gross_sales
FROM rows GROUP BY customer_unique_id
