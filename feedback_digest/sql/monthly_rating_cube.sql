WITH {{current_reviews}},
rated AS (SELECT split_part(sku, '-', 1) AS brand, date_trunc('month', review_date) AS month, rating
          FROM current_reviews WHERE rating BETWEEN 1 AND 5 AND sku IS NOT NULL AND review_date IS NOT NULL)
SELECT brand, CAST(month AS DATE), rating,
       grouping(brand) = 1, grouping(month) = 1, grouping(rating) = 1, count(*), avg(rating)
FROM rated GROUP BY CUBE (brand, month, rating)
