-- Each late order with the stage that took longest beyond its on-time median.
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
st AS (
  SELECT order_id, late_flag, customer_fixed,
         date_diff('second', order_purchase_timestamp, approved_fixed) AS p,
         date_diff('second', approved_fixed, carrier_fixed) AS s,
         date_diff('second', carrier_fixed, customer_fixed) AS c
  FROM d
),
norm AS (
  SELECT coalesce(median(p), 0) AS np, coalesce(median(s), 0) AS ns, coalesce(median(c), 0) AS nc
  FROM st WHERE late_flag = 0 AND customer_fixed IS NOT NULL
),
x AS (SELECT *, p - np AS xp, s - ns AS xs, c - nc AS xc, greatest(p - np, s - ns, c - nc) AS most FROM st, norm WHERE late_flag = 1)
SELECT order_id,
       CASE WHEN xp = most THEN 'payment' WHEN xs = most THEN 'seller' WHEN xc = most THEN 'carrier' ELSE 'unknown' END AS root_cause,
       most / 3600 AS excess_hours, p / 3600 AS payment_hours, s / 3600 AS seller_hours, c / 3600 AS carrier_hours
FROM x
