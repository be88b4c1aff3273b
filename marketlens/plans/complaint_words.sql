-- Words in review messages, with bad scores and late deliveries.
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
rv AS (SELECT * FROM order_reviews
       QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_score DESC NULLS LAST,
                                  order_id ASC NULLS LAST, review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST) = 1),
w AS (SELECT order_id, review_score <= 2 AS bad, unnest(list_distinct(regexp_extract_all(lower(strip_accents(review_comment_message)), '\p{L}{3,}'))) AS word
      FROM rv WHERE review_comment_message IS NOT NULL)
SELECT word, count(*) AS reviews, count(*) FILTER (bad) AS bad_reviews, CAST(CASE WHEN count(*) > 0 THEN CAST((2 * CAST(count(*) FILTER (bad) AS HUGEINT) * 10000 + count(*)) // (2 * CAST(count(*) AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(6,2)) AS bad_pct,
       count(*) FILTER (bad AND order_id IN (SELECT order_id FROM d WHERE late_flag = 1)) AS late_bad_reviews
FROM w GROUP BY 1
