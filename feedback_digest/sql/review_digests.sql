WITH {{current_reviews}},
{{proportional_sample}}
SELECT sku,
       string_agg(comment, ' | ' ORDER BY review_date DESC NULLS LAST, review_id) AS all_comments,
       avg(rating) AS avg_rating,
       count(*) AS total_reviews,
       min(review_date) AS period_start,
       max(review_date) AS period_end
FROM kept
GROUP BY sku
HAVING count(*) >= 5
