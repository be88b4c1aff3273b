-- The three states with the highest mean lead time.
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
sr AS (SELECT lt.order_id, lt.lead_time_days, c.customer_state
       FROM lt LEFT JOIN shop_customers c ON c.customer_id = lt.customer_id),
sp AS (SELECT lower(strip_accents(rtrim(customer_state))) AS k, rtrim(customer_state) AS s, count(*) AS n
       FROM sr WHERE customer_state IS NOT NULL GROUP BY 1, 2),
lab AS (SELECT k, first(s ORDER BY n DESC, s) AS customer_state FROM sp GROUP BY k),
g AS (SELECT lab.customer_state, count(*) AS delivered_orders, sum(lead_time_days) AS s,
             CAST(sign(sum(lead_time_days)) * CAST((2 * abs(CAST(sum(lead_time_days) AS HUGEINT)) * 100 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100
                  AS DECIMAL(10,2)) AS avg_lead_time_days
      FROM sr JOIN lab ON lab.k = lower(strip_accents(rtrim(sr.customer_state)))
      GROUP BY lower(strip_accents(rtrim(sr.customer_state))), lab.customer_state)
SELECT CAST(row_number() OVER (ORDER BY CAST(s AS DOUBLE) / delivered_orders DESC, customer_state) AS INTEGER) AS rank,
       customer_state, delivered_orders, avg_lead_time_days
FROM g ORDER BY rank LIMIT 3
