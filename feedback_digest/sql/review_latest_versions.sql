WITH {{current_reviews}}
SELECT c.*, (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews r WHERE r.review_id = c.review_id)) AS versions
FROM current_reviews c
