-- A promise per state and month from earlier deliveries, against the one shown.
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
sr AS (SELECT lt.*, c.customer_state, coalesce(lower(strip_accents(rtrim(c.customer_state))), chr(1)) AS k, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m
       FROM lt LEFT JOIN shop_customers c ON c.customer_id = lt.customer_id),
sp AS (SELECT k, rtrim(customer_state) AS s, count(*) AS n FROM sr WHERE customer_state IS NOT NULL GROUP BY 1, 2),
lab AS (SELECT k, first(s ORDER BY n DESC, s) AS customer_state FROM sp GROUP BY k),
km AS (SELECT DISTINCT k, m FROM sr),
kn AS (SELECT km.k, km.m, count(*) AS known_orders, quantile_disc(e.lead_time_days, 0.9) AS promise
       FROM km JOIN sr e ON e.k = km.k AND e.customer_fixed < km.m GROUP BY 1, 2)
SELECT any_value(lab.customer_state) AS customer_state, sr.m AS month_start, count(*) AS orders, coalesce(any_value(known_orders), 0) AS known_orders,
       any_value(promise) AS new_promise_days,
       avg(date_diff('day', CAST(order_purchase_timestamp AS DATE), order_estimated_delivery_date)) AS avg_shown_days,
       CASE WHEN any_value(promise) IS NOT NULL THEN CAST(CASE WHEN count(*) > 0 THEN CAST((2 * CAST(count(*) FILTER (lead_time_days <= promise) AS HUGEINT) * 10000 + count(*)) // (2 * CAST(count(*) AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(6,2)) END AS kept_new_pct,
       CAST(CASE WHEN count(*) > 0 THEN CAST((2 * CAST(count(*) FILTER (late_flag = 0) AS HUGEINT) * 10000 + count(*)) // (2 * CAST(count(*) AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(6,2)) AS kept_shown_pct
FROM sr LEFT JOIN kn USING (k, m) LEFT JOIN lab USING (k) GROUP BY sr.k, sr.m
