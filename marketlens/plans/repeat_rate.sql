-- Share of repeat buyers and orders per buyer.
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
b AS (SELECT c.customer_unique_id, count(*) AS n FROM d LEFT JOIN shop_customers c ON c.customer_id = d.customer_id
      WHERE c.customer_unique_id IS NOT NULL GROUP BY 1),
s AS (SELECT count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers, coalesce(sum(n), 0) AS orders FROM b)
SELECT buyers, repeat_buyers, CAST(CASE WHEN (buyers) = 0 THEN NULL ELSE CAST((2 * CAST(repeat_buyers AS HUGEINT) * 10000 + (buyers)) // (2 * CAST(buyers AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(6,2)) AS repeat_rate_pct,
       CAST(CASE WHEN (buyers) = 0 THEN NULL ELSE CAST((2 * CAST(orders AS HUGEINT) * 100 + (buyers)) // (2 * CAST(buyers AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(10,2)) AS orders_per_buyer FROM s
