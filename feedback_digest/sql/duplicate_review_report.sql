SELECT review_id, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews r2 WHERE r2.review_id = r.review_id)) AS versions,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews r2 WHERE r2.review_id = r.review_id)),
       count(DISTINCT coalesce(CAST(rating AS VARCHAR), '<null>')) > 1,
       count(DISTINCT coalesce('v' || comment, '<null>')) > 1,
       min(ingested_at), max(ingested_at)
FROM reviews r GROUP BY review_id HAVING count(*) > 1
