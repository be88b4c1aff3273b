-- The categories that buyers of each category bought later.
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
it AS (SELECT d.customer_id, d.order_purchase_timestamp AS bought, coalesce(p.product_category_name, 'unknown') AS category
       FROM d JOIN order_items i ON i.order_id = d.order_id LEFT JOIN products p ON p.product_id = i.product_id),
sp AS (SELECT lower(strip_accents(rtrim(category))) AS k, rtrim(category) AS s, count(*) AS n FROM it GROUP BY 1, 2),
lab AS (SELECT k, first(s ORDER BY n DESC, s) AS label FROM sp GROUP BY k),
b AS (SELECT DISTINCT c.customer_unique_id AS u, bought, lower(strip_accents(rtrim(category))) AS k FROM it JOIN shop_customers c ON c.customer_id = it.customer_id WHERE c.customer_unique_id IS NOT NULL),
nx AS (SELECT x.k, y.k AS nk, count(DISTINCT x.u) AS buyers FROM b x JOIN b y ON x.u = y.u AND y.bought > x.bought GROUP BY 1, 2),
rt AS (SELECT x.k, count(DISTINCT x.u) AS returning_buyers FROM b x JOIN b y ON x.u = y.u AND y.bought > x.bought GROUP BY 1)
SELECT a.label AS product_category, z.label AS next_category, buyers, returning_buyers, CAST(CASE WHEN returning_buyers > 0 THEN CAST((2 * CAST(buyers AS HUGEINT) * 10000 + returning_buyers) // (2 * CAST(returning_buyers AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(6,2)) AS next_pct
FROM nx JOIN rt USING (k) JOIN lab a USING (k) JOIN lab z ON z.k = nx.nk
