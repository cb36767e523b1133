WITH {{current_reviews}},
{{stop}},
rated AS (
    SELECT review_id, rating, comment FROM current_reviews
    WHERE rating BETWEEN 1 AND 5 AND comment IS NOT NULL
),
per_rating AS (SELECT rating, count(*) AS n FROM rated GROUP BY rating),
terms AS (SELECT review_id, rating, unnest({{terms}}) AS term FROM rated),
counts AS (
    SELECT rating, term, count(*) AS reviews FROM terms WHERE term NOT IN (SELECT term FROM stop)
    GROUP BY rating, term
),
ranked AS (
    SELECT rating, CAST(row_number() OVER (PARTITION BY rating ORDER BY reviews DESC, term) AS BIGINT)
           AS rank, term, reviews
    FROM counts
)
SELECT r.rating, r.rank, r.term, r.reviews, r.reviews / p.n AS share
FROM ranked r JOIN per_rating p ON r.rating = p.rating
WHERE r.rank <= 20
