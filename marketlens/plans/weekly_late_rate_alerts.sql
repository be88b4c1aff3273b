-- Weekly late rate with alert levels.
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
g AS (SELECT CAST(date_trunc('week', order_purchase_timestamp) AS DATE) AS week_start, count(*) AS delivered_orders,
             count(*) FILTER (WHERE late_flag = 1) AS late_orders FROM d GROUP BY 1)
SELECT g.week_start, g.delivered_orders, g.late_orders,
       CAST(CASE WHEN (g.delivered_orders) = 0 THEN NULL ELSE CAST((2 * CAST(g.late_orders AS HUGEINT) * 10000 + (g.delivered_orders)) // (2 * CAST(g.delivered_orders AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(6,2)) AS late_rate_pct,
       CASE WHEN g.late_orders * 100 > g.delivered_orders * 15 AND coalesce(p.late_orders * 100 > p.delivered_orders * 10, false) THEN 'critical'
            WHEN g.late_orders * 100 > g.delivered_orders * 10 AND coalesce(p.late_orders * 100 > p.delivered_orders * 10, false) THEN 'alert'
            ELSE 'none' END AS alert_level
FROM g LEFT JOIN g p ON p.week_start = g.week_start - 7
