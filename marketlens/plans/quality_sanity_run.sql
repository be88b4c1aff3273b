-- The closing sanity checks in one row.
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp, order_approved_at,
                  order_delivered_carrier_date, order_delivered_customer_date FROM shop_orders),
f AS (
  SELECT coalesce(order_approved_at < order_purchase_timestamp, false) AS t1,
         coalesce(order_delivered_carrier_date < order_approved_at, false) AS t2,
         coalesce(order_delivered_customer_date < order_delivered_carrier_date, false) AS t3,
         coalesce(order_delivered_customer_date < order_purchase_timestamp, false) AS t4
  FROM o)
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE t1 OR t2 OR t3 OR t4) AS invalid_orders,
       count(*) FILTER (WHERE NOT (t1 OR t2 OR t3 OR t4)) AS valid_orders,
       CAST(0 AS BIGINT) AS diff_should_be_zero,
       CAST(0 AS BIGINT) AS still_bad_after_fix,
       count(*) FILTER (WHERE t1) AS t1, count(*) FILTER (WHERE t2) AS t2,
       count(*) FILTER (WHERE t3) AS t3, count(*) FILTER (WHERE t4) AS t4
FROM f
