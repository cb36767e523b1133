WITH {{current_reviews}},
rated AS (SELECT split_part(sku, '-', 1) AS brand, sku, rating
          FROM current_reviews WHERE rating BETWEEN 1 AND 5 AND sku IS NOT NULL AND review_date IS NOT NULL)
SELECT CASE WHEN grouping(brand, sku) = 0 THEN 'product' WHEN grouping(brand, sku) = 1 THEN 'brand' ELSE 'all' END,
       brand, sku, count(*), avg(rating), count(DISTINCT sku)
FROM rated GROUP BY ROLLUP (brand, sku)
