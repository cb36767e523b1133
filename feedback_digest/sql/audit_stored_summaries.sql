WITH built AS (
    SELECT DISTINCT sku, created_at, summary_date, total_reviews_analyzed, avg_rating, review_period_start, review_period_end
    FROM summary_history
),
moments AS (SELECT DISTINCT sku, created_at FROM summary_history),
-- Every version known at the moment of a review that ever had the product's code; the last one counts.
known AS (
    SELECT m.sku AS product, m.created_at, r.*
    FROM moments m
    JOIN (SELECT DISTINCT sku, review_id FROM reviews) own ON own.sku = m.sku
    JOIN reviews r ON r.review_id = own.review_id AND r.ingested_at <= m.created_at AT TIME ZONE 'UTC'
    QUALIFY row_number() OVER (
        PARTITION BY m.sku, m.created_at, r.review_id
        ORDER BY r.ingested_at DESC, r.rating DESC NULLS LAST, r.comment DESC NULLS LAST, r.sku DESC NULLS LAST,
                 r.user_id DESC NULLS LAST, r.review_date DESC NULLS LAST) = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product, created_at, rating ORDER BY review_date DESC NULLS LAST, review_id) AS place,
           count(*) OVER (PARTITION BY product, created_at, rating) AS n
    FROM known WHERE sku = product AND rating IS NOT NULL AND comment IS NOT NULL
),
samples AS (
    SELECT product AS sku, created_at, count(*) AS n, avg(rating) AS mean, min(review_date) AS first, max(review_date) AS last
    FROM ranked WHERE place <= greatest(1, CAST(round(CAST(n AS DECIMAL(20, 0)) * 0.25, 0) AS BIGINT))
    GROUP BY ALL
)
SELECT b.sku, b.created_at, b.summary_date, b.total_reviews_analyzed, b.avg_rating, coalesce(s.n, 0), s.mean, s.first, s.last,
       coalesce(s.n >= 5 AND s.n = b.total_reviews_analyzed AND s.first IS NOT DISTINCT FROM b.review_period_start
                AND s.last IS NOT DISTINCT FROM b.review_period_end AND abs(s.mean - b.avg_rating) <= 0.000001, false)
FROM built b LEFT JOIN samples s USING (sku, created_at)
