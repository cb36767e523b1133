WITH {{current_reviews}},
rated AS (
    SELECT sku, rating, review_date FROM current_reviews
    WHERE rating BETWEEN 1 AND 5 AND sku IS NOT NULL AND review_date <= DATE '2024-01-31'
),
splits AS (
    SELECT d.sku, d.review_date,
           count(*) FILTER (r.review_date < d.review_date) AS b, count(*) FILTER (r.review_date >= d.review_date) AS s,
           avg(r.rating) FILTER (r.review_date < d.review_date) AS p, avg(r.rating) FILTER (r.review_date >= d.review_date) AS q
    FROM (SELECT DISTINCT sku, review_date FROM rated) d JOIN rated r USING (sku)
    GROUP BY d.sku, d.review_date
),
judged AS (
    SELECT *, b * s / (b + s) * (p - q) ** 2 AS strength, max(b * s / (b + s) * (p - q) ** 2) OVER (PARTITION BY sku) AS greatest
    FROM splits WHERE b > 0
)
SELECT sku, review_date, b, s, p, q FROM judged
WHERE greatest > 1e-12 AND strength >= greatest * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY review_date) = 1
