-- Delivered orders, sales, late rate and lead time per seller.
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
po AS (SELECT seller_id, order_id, count(*) AS item_rows, sum(price + freight_value) AS gross FROM order_items GROUP BY 1, 2),
g AS (
  SELECT po.seller_id, count(*) AS delivered_orders, sum(po.item_rows) AS items,
         CAST(coalesce(sum(po.gross), 0) AS DECIMAL(23,2)) AS gross_sales,
         count(*) FILTER (WHERE d.late_flag = 1) AS late_orders,
         sum(d.lead_time_days) AS lead_sum, count(d.lead_time_days) AS lead_count
  FROM po JOIN d ON d.order_id = po.order_id GROUP BY 1
)
SELECT g.seller_id, s.seller_state, g.delivered_orders, CAST(g.items AS BIGINT) AS items, g.gross_sales, g.late_orders,
       CAST(CASE WHEN (g.delivered_orders) = 0 THEN NULL ELSE CAST((2 * CAST(g.late_orders AS HUGEINT) * 10000 + CAST(g.delivered_orders AS HUGEINT)) // (2 * CAST(g.delivered_orders AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(6,2)) AS late_rate_pct,
       CAST(CASE WHEN (g.lead_count) = 0 THEN NULL ELSE CAST((2 * CAST(g.lead_sum AS HUGEINT) * 100 + CAST(g.lead_count AS HUGEINT)) // (2 * CAST(g.lead_count AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(10,2)) AS avg_lead_time_days
FROM g LEFT JOIN shop_sellers s ON s.seller_id = g.seller_id
