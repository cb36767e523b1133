WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY review_id, ingested_at
        ORDER BY rating DESC NULLS LAST, comment DESC NULLS LAST, sku DESC NULLS LAST, user_id DESC NULLS LAST,
                 review_date DESC NULLS LAST) AS choice
    FROM reviews
)
SELECT review_id, row_number() OVER later_last AS version, sku, user_id, rating, comment, review_date,
       ingested_at AS valid_from, lead(ingested_at) OVER later_last AS valid_to
FROM versions WHERE choice = 1
WINDOW later_last AS (PARTITION BY review_id ORDER BY ingested_at)
