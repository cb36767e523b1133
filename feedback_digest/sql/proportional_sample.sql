WITH {{current_reviews}},
{{proportional_sample}}
SELECT review_id, sku, rating, comment, review_date, recency_rank, quota FROM kept
