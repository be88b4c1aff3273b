-- Payments of valid orders per payment type with percentage shares.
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
p AS (SELECT coalesce(payment_type, 'unknown') AS t, payment_value FROM order_payments
      WHERE order_id IN (SELECT order_id FROM v)),
sp AS (SELECT lower(strip_accents(rtrim(t))) AS k, rtrim(t) AS s, count(*) AS n FROM p GROUP BY 1, 2),
lab AS (SELECT k, first(s ORDER BY n DESC, s) AS payment_type FROM sp GROUP BY k),
g AS (SELECT lower(strip_accents(rtrim(t))) AS k, count(*) AS txn_count, sum(payment_value) AS amount FROM p GROUP BY 1),
tot AS (SELECT sum(txn_count) AS tn, sum(amount) AS ta FROM g)
SELECT lab.payment_type, g.txn_count, CAST(g.amount AS DECIMAL(22,2)) AS amount,
       CAST(CASE WHEN (tot.tn) = 0 THEN NULL ELSE CAST((2 * CAST(g.txn_count AS HUGEINT) * 10000 + (tot.tn)) // (2 * CAST(tot.tn AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(6,2)) AS pct_txn,
       CAST(CASE WHEN (tot.ta * 100) = 0 THEN NULL ELSE CAST((2 * CAST(g.amount * 100 AS HUGEINT) * 10000 + CAST(tot.ta * 100 AS HUGEINT)) // (2 * CAST(tot.ta * 100 AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(6,2)) AS pct_amount
FROM g JOIN lab USING (k), tot
