WITH {{current_reviews}}
SELECT sku, count(*),
       CAST(sum(CASE WHEN rating IS NULL THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN rating IS NOT NULL AND NOT rating BETWEEN 1 AND 5 THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN comment IS NULL THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN regexp_full_match(comment, '{{space}}*') THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN review_date IS NULL THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN review_date > CAST(ingested_at AS DATE) THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM current_reviews GROUP BY sku
