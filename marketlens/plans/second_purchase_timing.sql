-- Buyers who bought again, and how soon, per month of first purchase.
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
b AS (SELECT c.customer_unique_id AS u, d.*, row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY order_purchase_timestamp, d.order_id) AS n
      FROM d JOIN shop_customers c ON c.customer_id = d.customer_id WHERE c.customer_unique_id IS NOT NULL),
w AS (SELECT CAST(a.order_purchase_timestamp AS DATE) AS d1, CAST(z.order_purchase_timestamp AS DATE) AS d2, CAST(a.customer_fixed AS DATE) AS dd
      FROM b a LEFT JOIN b z ON z.u = a.u AND z.n = 2 WHERE a.n = 1)
SELECT CAST(date_trunc('month', d1) AS DATE) AS month_start, count(*) AS buyers, count(d2) AS second_buyers, median(d2 - d1) AS p50_days,
       count(*) FILTER (d2 < dd) AS before_delivery, count(*) FILTER (d2 - dd BETWEEN 0 AND 7) AS within_7_days,
       count(*) FILTER (d2 - dd BETWEEN 0 AND 14) AS within_14_days, count(*) FILTER (d2 - dd BETWEEN 0 AND 30) AS within_30_days
FROM w GROUP BY 1
