-- Review scores of late against on-time delivered orders.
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
lr AS (
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM order_reviews
QUALIFY row_number() OVER (PARTITION BY review_id
                           ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
                                    review_score DESC NULLS LAST, order_id ASC NULLS LAST,
                                    review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST) = 1
),
g AS (
  SELECT CASE WHEN d.late_flag = 1 THEN 'late' ELSE 'on_time' END AS delivery, count(*) AS reviews,
         sum(lr.review_score) AS score_sum, count(lr.review_score) AS scored,
         count(*) FILTER (WHERE lr.review_score <= 2) AS low_scores
  FROM lr JOIN d ON d.order_id = lr.order_id GROUP BY 1
)
SELECT delivery, reviews, CAST(CASE WHEN (scored) = 0 THEN NULL ELSE CAST((2 * CAST(score_sum AS HUGEINT) * 100 + CAST(scored AS HUGEINT)) // (2 * CAST(scored AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(4,2)) AS avg_review_score,
       CAST(CASE WHEN (scored) = 0 THEN NULL ELSE CAST((2 * CAST(low_scores AS HUGEINT) * 10000 + CAST(scored AS HUGEINT)) // (2 * CAST(scored AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(6,2)) AS low_score_pct
FROM g
