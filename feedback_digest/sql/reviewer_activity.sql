WITH {{current_reviews}}
SELECT user_id, count(*), count(DISTINCT sku), min(review_date), max(review_date),
       avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END),
       sum(CASE WHEN rating = 5 THEN 1 ELSE 0 END) / count(*)
FROM current_reviews WHERE user_id IS NOT NULL GROUP BY user_id
