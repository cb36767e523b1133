WITH all_reviews AS (SELECT * FROM reviews),
gone AS (SELECT * FROM all_reviews WHERE review_id IN (SELECT review_id FROM all_reviews WHERE user_id % 20 = 0)),
remaining AS (
    SELECT * FROM all_reviews WHERE review_id NOT IN (SELECT review_id FROM gone)
    QUALIFY row_number() OVER (
        PARTITION BY review_id
        ORDER BY ingested_at DESC NULLS LAST, rating DESC NULLS LAST, comment DESC NULLS LAST, sku DESC NULLS LAST) = 1
),
strata AS (
    SELECT sku, greatest(1, CAST(round(CAST(count(*) AS DECIMAL(20, 0)) * 0.25, 0) AS BIGINT)) AS quota
    FROM remaining WHERE sku IS NOT NULL AND rating IS NOT NULL AND comment IS NOT NULL GROUP BY sku, rating
),
digested AS (SELECT sku FROM strata GROUP BY sku HAVING sum(quota) >= 5)
SELECT s.sku, s.created_at, s.summary_date, count(DISTINCT g.review_id) AS erased_reviews,
       s.sku IN (SELECT sku FROM digested) AS rebuild
FROM summary_history s
JOIN gone g ON g.sku = s.sku AND g.rating IS NOT NULL AND g.comment IS NOT NULL
    AND g.ingested_at <= s.created_at AT TIME ZONE 'UTC'
    AND (g.review_date IS NULL OR s.review_period_start IS NULL OR g.review_date >= s.review_period_start)
    AND (g.review_date IS NULL OR s.review_period_end IS NULL OR g.review_date <= s.review_period_end)
GROUP BY s.sku, s.created_at, s.summary_date
