-- The KPI card the full refresh returns from its published views.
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
c AS (
  SELECT (SELECT count(*) FROM o) AS total_orders,
         (SELECT count(*) FROM o) - (SELECT count(*) FROM v) AS invalid_orders,
         (SELECT count(*) FROM d) AS delivered,
         (SELECT count(*) FROM d WHERE late_flag = 1) AS late,
         (SELECT sum(lead_time_days) FROM d) AS lead_sum,
         (SELECT count(lead_time_days) FROM d) AS lead_count
)
SELECT total_orders AS total_orders_raw, total_orders AS total_orders_clean, invalid_orders,
       CAST(CASE WHEN (total_orders) = 0 THEN 0 ELSE CAST((2 * CAST(invalid_orders AS HUGEINT) * 10000 + (total_orders)) // (2 * CAST(total_orders AS HUGEINT)) AS DECIMAL(38,0)) / 10000 END AS DECIMAL(6,4)) AS invalid_ratio_vs_raw,
       delivered AS delivered_orders_valid, delivered - late AS on_time_orders,
       CAST(CASE WHEN lead_count = 0 THEN NULL ELSE
            sign(lead_sum) * CAST((2 * abs(CAST(lead_sum AS HUGEINT)) * 100 + lead_count) // (2 * lead_count) AS DECIMAL(38,0)) / 100 END
            AS DECIMAL(10,2)) AS avg_lead_time_days,
       CAST(CASE WHEN (delivered) = 0 THEN NULL ELSE CAST((2 * CAST(late AS HUGEINT) * 10000 + (delivered)) // (2 * CAST(delivered AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(6,2)) AS late_rate_pct
FROM c
