WITH {{current_reviews}},
rated AS (SELECT sku, rating FROM current_reviews
          WHERE rating BETWEEN 1 AND 5 AND sku IS NOT NULL AND review_date IS NOT NULL),
cum AS (SELECT r.sku, k.r AS r,
               (SELECT count(*) FROM rated x WHERE x.sku = r.sku AND x.rating <= k.r) AS c,
               (SELECT count(*) FROM rated x WHERE x.sku = r.sku) AS n
        FROM (SELECT DISTINCT sku FROM rated) r, (SELECT unnest([1,2,3,4,5]) AS r) k)
SELECT sku, max(n),
       CAST(min(CASE WHEN c * 4 >= n THEN r END) AS BIGINT),
       CAST(min(CASE WHEN c * 2 >= n THEN r END) AS BIGINT),
       CAST(min(CASE WHEN c * 4 >= 3 * n THEN r END) AS BIGINT),
       (SELECT count(*) FROM rated x WHERE x.sku = cum.sku AND x.rating = 5) / max(n),
       (SELECT count(*) FROM rated x WHERE x.sku = cum.sku AND x.rating <= 2) / max(n)
FROM cum GROUP BY sku
