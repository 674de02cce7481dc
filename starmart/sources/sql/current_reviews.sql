-- The current row of each review, typed.
-- uses: readable_numbers, readable_times
SELECT review_id, order_id, n.whole AS review_score, t.value AS created_at, review_comment
FROM raw_order_reviews r
LEFT JOIN readable_numbers n ON n.text = r.review_score
LEFT JOIN readable_times t ON t.text = review_created_at
WHERE review_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY review_id
    ORDER BY _source_file DESC, order_id DESC, r.review_score DESC, review_created_at DESC,
             review_comment DESC
)
