WITH {{current_reviews}},
rated AS (SELECT * FROM current_reviews WHERE rating BETWEEN 1 AND 5 AND sku IS NOT NULL AND review_date IS NOT NULL),
days AS (SELECT DISTINCT sku, review_date FROM rated)
SELECT d.sku, d.review_date,
       (SELECT count(*) FROM rated r WHERE r.sku = d.sku AND r.review_date = d.review_date),
       count(*), avg(r.rating)
FROM days d JOIN rated r ON r.sku = d.sku AND r.review_date BETWEEN d.review_date - 29 AND d.review_date
GROUP BY d.sku, d.review_date
