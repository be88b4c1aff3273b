-- Delivered sales per purchase month and product category.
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
rows AS (
  SELECT CAST(date_trunc('month', d.order_purchase_timestamp) AS DATE) AS month_start, d.order_id,
         coalesce(p.product_category_name, 'unknown') AS category, i.price, i.freight_value
  FROM d JOIN order_items i ON i.order_id = d.order_id
  LEFT JOIN products p ON p.product_id = i.product_id
),
sp AS (SELECT lower(strip_accents(rtrim(category))) AS k, rtrim(category) AS s, count(*) AS n FROM rows GROUP BY 1, 2),
lab AS (SELECT k, first(s ORDER BY n DESC, s) AS product_category FROM sp GROUP BY k),
g AS (
  SELECT month_start, lower(strip_accents(rtrim(category))) AS k, count(DISTINCT order_id) AS delivered_orders,
         CAST(sum(price) AS DECIMAL(22,2)) AS revenue_without_freight,
         CAST(sum(freight_value) AS DECIMAL(22,2)) AS freight_total,
         CAST(sum(price + freight_value) AS DECIMAL(23,2)) AS gross_sales
  FROM rows GROUP BY 1, 2
)
SELECT g.month_start, lab.product_category, g.delivered_orders, g.revenue_without_freight, g.freight_total, g.gross_sales
FROM g JOIN lab USING (k)
