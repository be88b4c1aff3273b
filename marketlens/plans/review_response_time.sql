-- Days from review creation to answer per creation month.
WITH lr AS (
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM order_reviews
QUALIFY row_number() OVER (PARTITION BY review_id
                           ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
                                    review_score DESC NULLS LAST, order_id ASC NULLS LAST,
                                    review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST) = 1
), r AS (
  SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS month_start,
         CAST(date_diff('day', CAST(review_creation_date AS DATE), CAST(review_answer_timestamp AS DATE)) AS INTEGER) AS days
  FROM lr
), g AS (
  SELECT month_start, count(*) AS reviews, count(*) FILTER (WHERE days IS NULL) AS unanswered,
         sum(days) AS day_sum, count(days) AS answered,
         CAST(quantile_cont(days, 0.5) AS DOUBLE) AS p50_response_days,
         CAST(quantile_cont(days, 0.9) AS DOUBLE) AS p90_response_days
  FROM r GROUP BY 1
)
SELECT month_start, reviews, unanswered,
       CAST(CASE WHEN answered = 0 THEN NULL ELSE
            sign(day_sum) * CAST((2 * abs(CAST(day_sum AS HUGEINT)) * 100 + answered) // (2 * answered) AS DECIMAL(38,0)) / 100 END
            AS DECIMAL(10,2)) AS avg_response_days,
       p50_response_days, p90_response_days
FROM g
