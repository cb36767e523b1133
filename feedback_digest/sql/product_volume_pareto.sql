WITH {{current_reviews}},
vol AS (SELECT sku, count(*) AS reviews FROM current_reviews
        WHERE sku IS NOT NULL AND comment IS NOT NULL GROUP BY sku),
r AS (SELECT sku, reviews, row_number() OVER (ORDER BY reviews DESC, sku) AS rank,
             sum(reviews) OVER (ORDER BY reviews DESC, sku ROWS UNBOUNDED PRECEDING) AS cum,
             sum(reviews) OVER () AS total
      FROM vol)
SELECT sku, reviews, CAST(rank AS BIGINT), cum / total, (cum - reviews) / total < 0.8 FROM r
