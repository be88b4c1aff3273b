-- Rows of each published BI view.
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
vi AS (SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM v)),
vp AS (SELECT * FROM order_payments WHERE order_id IN (SELECT order_id FROM v))
SELECT 'v_orders_core' AS view_name, count(*) AS rows FROM f
UNION ALL SELECT 'v_order_items_enriched', count(*) FROM vi
UNION ALL SELECT 'v_payments_per_order', count(DISTINCT order_id) FROM vp
UNION ALL SELECT 'v_daily_sales', count(DISTINCT CAST(d.order_purchase_timestamp AS DATE)) FROM d JOIN vi ON vi.order_id = d.order_id
UNION ALL SELECT 'v_delivery_lead_time', count(*) FROM lt
UNION ALL SELECT 'v_late_orders', count(*) FROM d WHERE late_flag = 1
UNION ALL SELECT 'v_payment_mix', count(DISTINCT lower(strip_accents(rtrim(coalesce(payment_type, 'unknown'))))) FROM vp
UNION ALL SELECT 'v_kpi_summary', 1
UNION ALL SELECT 'v_category_sales_monthly', count(*) FROM (
  SELECT DISTINCT date_trunc('month', d.order_purchase_timestamp), lower(strip_accents(rtrim(coalesce(p.product_category_name, 'unknown'))))
  FROM d JOIN vi ON vi.order_id = d.order_id LEFT JOIN products p ON p.product_id = vi.product_id)
UNION ALL SELECT 'v_state_lead_time', count(*) FROM (
  SELECT DISTINCT lower(strip_accents(rtrim(c.customer_state))) FROM lt LEFT JOIN shop_customers c ON c.customer_id = lt.customer_id)
UNION ALL SELECT 'v_repeat_customers', count(*) FROM (
  SELECT DISTINCT c.customer_unique_id FROM d LEFT JOIN shop_customers c ON c.customer_id = d.customer_id)
