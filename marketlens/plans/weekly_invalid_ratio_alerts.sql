-- Weekly share of invalid orders with an alert above 2%.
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
g AS (SELECT CAST(date_trunc('week', order_purchase_timestamp) AS DATE) AS week_start, count(*) AS total_orders,
             count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp
                                OR order_delivered_carrier_date < order_approved_at
                                OR order_delivered_customer_date < order_delivered_carrier_date
                                OR order_delivered_customer_date < order_purchase_timestamp) AS invalid_orders
      FROM o GROUP BY 1)
SELECT week_start, total_orders, invalid_orders,
       CAST(CASE WHEN (total_orders) = 0 THEN NULL ELSE CAST((2 * CAST(invalid_orders AS HUGEINT) * 10000 + (total_orders)) // (2 * CAST(total_orders AS HUGEINT)) AS DECIMAL(38,0)) / 10000 END AS DECIMAL(6,4)) AS invalid_ratio,
       CASE WHEN invalid_orders * 100 > total_orders * 2 THEN 1 ELSE 0 END AS alert
FROM g
