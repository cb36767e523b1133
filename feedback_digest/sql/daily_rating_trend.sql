WITH {{current_reviews}},
rated AS (SELECT * FROM current_reviews WHERE rating BETWEEN 1 AND 5 AND sku IS NOT NULL AND review_date IS NOT NULL)
SELECT review_date, count(*), avg(rating), sum(CASE WHEN rating <= 2 THEN 1 ELSE 0 END) / count(*),
       count(DISTINCT sku)
FROM rated GROUP BY review_date
