WITH {{current_reviews}},
rated AS (SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, rating
          FROM current_reviews WHERE rating BETWEEN 1 AND 5 AND sku IS NOT NULL AND review_date IS NOT NULL)
SELECT month,
       CAST(sum(CASE WHEN rating = 1 THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN rating = 2 THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN rating = 3 THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN rating = 4 THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN rating = 5 THEN 1 ELSE 0 END) AS BIGINT),
       count(*), avg(rating)
FROM rated GROUP BY month
