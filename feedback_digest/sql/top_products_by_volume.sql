WITH {{current_reviews}},
vol AS (
    SELECT sku, count(*) AS reviews,
           avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS avg_rating
    FROM current_reviews WHERE sku IS NOT NULL AND comment IS NOT NULL GROUP BY sku
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY reviews DESC, sku) AS BIGINT) AS rank, sku, reviews, avg_rating
    FROM vol
) WHERE rank <= 100
