-- Approval hours and late rate per payment type, orders under the type that paid most.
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
p AS (SELECT order_id, coalesce(payment_type, 'unknown') AS t, payment_value FROM order_payments WHERE order_id IN (SELECT order_id FROM v)),
sp AS (SELECT lower(strip_accents(rtrim(t))) AS k, rtrim(t) AS s, count(*) AS n FROM p GROUP BY 1, 2),
lab AS (SELECT k, first(s ORDER BY n DESC, s) AS payment_type FROM sp GROUP BY k),
per AS (SELECT order_id, payment_type, sum(payment_value) AS paid FROM p JOIN lab ON lab.k = lower(strip_accents(rtrim(t))) GROUP BY 1, 2),
main AS (SELECT order_id, first(payment_type ORDER BY paid DESC, payment_type) AS payment_type FROM per GROUP BY 1),
r2 AS (SELECT payment_type, date_diff('second', order_purchase_timestamp, order_approved_at) / 3600 AS h, is_delivered, late_flag FROM f JOIN main USING (order_id))
SELECT payment_type, count(*) AS orders, count(h) AS approved_orders, avg(h) AS avg_approval_hours,
       quantile_cont(h, 0.5) AS p50_approval_hours, quantile_cont(h, 0.9) AS p90_approval_hours,
       count(*) FILTER (is_delivered = 1) AS delivered_orders,
       CAST(CASE WHEN count(*) FILTER (is_delivered = 1) > 0 THEN CAST((2 * CAST(count(*) FILTER (is_delivered = 1 AND late_flag = 1) AS HUGEINT) * 10000 + count(*) FILTER (is_delivered = 1)) // (2 * CAST(count(*) FILTER (is_delivered = 1) AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(6,2)) AS late_rate_pct
FROM r2 GROUP BY 1
