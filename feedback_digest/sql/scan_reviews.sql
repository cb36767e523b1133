SELECT *, CASE WHEN sku IS NULL THEN 'null_sku'
               WHEN rating IS NULL THEN 'null_rating'
               WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
               WHEN comment IS NULL THEN 'null_comment'
               WHEN review_date IS NULL THEN 'null_date'
               WHEN review_date > CAST(ingested_at AS DATE) THEN 'future_date' END AS issue
FROM reviews
