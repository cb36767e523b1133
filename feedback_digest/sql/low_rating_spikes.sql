WITH {{current_reviews}},
base AS (SELECT sku, CAST(date_trunc('week', review_date) AS DATE) AS week, rating
         FROM current_reviews WHERE sku IS NOT NULL AND review_date IS NOT NULL),
weekly AS (SELECT sku, week, CAST(sum(CASE WHEN rating IN (1, 2) THEN 1 ELSE 0 END) AS BIGINT) AS low
           FROM base GROUP BY sku, week)
SELECT w.sku, w.week, w.low,
       coalesce((SELECT sum(p.low) FROM weekly p WHERE p.sku = w.sku
                 AND p.week >= w.week - INTERVAL 56 DAY AND p.week < w.week), 0) / 8.0 AS baseline
FROM weekly w
WHERE w.low >= 5 AND w.low >= 3 * coalesce((SELECT sum(p.low) FROM weekly p WHERE p.sku = w.sku
                 AND p.week >= w.week - INTERVAL 56 DAY AND p.week < w.week), 0) / 8.0
