-- The latest version of each review, over-wide titles dropped.
SELECT * FROM (SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM order_reviews
QUALIFY row_number() OVER (PARTITION BY review_id
                           ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
                                    review_score DESC NULLS LAST, order_id ASC NULLS LAST,
                                    review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST) = 1)
WHERE review_comment_title IS NULL OR length(rtrim(review_comment_title)) <= 200
