-- Late rate per customer state and purchase month.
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
sr AS (SELECT lower(strip_accents(rtrim(c.customer_state))) AS k, rtrim(c.customer_state) AS s,
              CAST(date_trunc('month', d.order_purchase_timestamp) AS DATE) AS month_start, d.late_flag
       FROM d LEFT JOIN shop_customers c ON c.customer_id = d.customer_id),
sp AS (SELECT k, s, count(*) AS n FROM sr WHERE s IS NOT NULL GROUP BY 1, 2),
lab AS (SELECT k, first(s ORDER BY n DESC, s) AS customer_state FROM sp GROUP BY k),
g AS (SELECT k, month_start, count(*) AS delivered_orders, count(*) FILTER (WHERE late_flag = 1) AS late_orders FROM sr GROUP BY 1, 2)
SELECT lab.customer_state, g.month_start, g.delivered_orders, g.late_orders,
       CAST(CAST((2 * CAST(g.late_orders AS HUGEINT) * 10000 + g.delivered_orders) // (2 * CAST(g.delivered_orders AS HUGEINT)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(6,2)) AS late_rate_pct
FROM g LEFT JOIN lab ON lab.k IS NOT DISTINCT FROM g.k
